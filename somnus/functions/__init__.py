"""Column expressions shared by the staging, star-schema and report jobs."""

from somnus.functions.text import trim_spaces, lower_trim, upper_trim
from somnus.functions.keys import surrogate_key, hash_email, hash_phone, digits_only
from somnus.functions.dates import (month_start, quarter_start, month_label, days_between,
                                    age_in_years, parse_iso_wallclock, iso_wallclock_ok,
                                    date_lit, ts_lit)
from somnus.functions.rates import half_up_ratio, money_sum, to_cents, round_half_up
from somnus.functions.clinical import severity_category, is_follow_up_type
