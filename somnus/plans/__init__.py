"""The clinic data model as DataFrame plans: raw, staging, star schema, mart,
reports, checks and the load and build jobs that publish them."""
