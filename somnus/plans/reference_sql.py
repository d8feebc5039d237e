"""Reference SQL (DuckDB dialect) stating what the clinic model returns.

The statements run over the landing tables registered as views under their
own names and are used by the tests to check the Spark plans.  Each public
constant is named for the table it computes.  Shared common table
expressions rebuild the raw layer with the same load rule as the loaders.
"""

from __future__ import annotations

from somnus import schemas

AS_OF = "DATE '2024-10-01'"
RUN_TS = "TIMESTAMP '2024-10-01 06:00:00'"


def _violation(table: schemas.RawTable) -> str:
    parts = [f"{c} IS NULL" for c in table.not_null]
    parts += [f"coalesce(length({c}) > {n}, false)" for c, n in table.max_length.items()]
    return " OR ".join(parts)


ISO_RE = (r"^(\d{4}-\d{2}-\d{2})([T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?$")


def _note_ts(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{ISO_RE}') THEN try_cast("
            f"regexp_extract({col}, '{ISO_RE}', 1) || ' ' || "
            f"coalesce(nullif(regexp_extract({col}, '{ISO_RE}', 3), ''), '00:00:00') AS TIMESTAMP) END")


def _raw_incremental(table: schemas.RawTable) -> str:
    viol = _violation(table)
    if table.temporal_text:
        for c in table.temporal_text:
            viol += f" OR ({c} IS NOT NULL AND ({_note_ts(c)}) IS NULL)"
    cols = []
    for name, _ in table.stored_columns:
        if name in table.temporal_text:
            cols.append(f"{_note_ts('t.' + name)} AS {name}")
        elif name in table.score_columns:
            cols.append(f"CASE WHEN isnan(t.{name}) THEN NULL ELSE t.{name} END AS {name}")
        else:
            cols.append(f"t.{name}")
    m = table.mark_column
    return f"""raw_{table.name} AS (
  WITH d AS (SELECT received_at, max({m}) AS dmax, bool_or({viol}) AS failed
             FROM {table.name} GROUP BY received_at),
       mk AS (SELECT received_at, failed,
                     max(CASE WHEN NOT failed THEN dmax END) OVER (
                       ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
              FROM d)
  SELECT {', '.join(cols)}, t.received_at AS _ingested_at
  FROM {table.name} t JOIN mk ON t.received_at = mk.received_at
  WHERE NOT mk.failed AND (mk.mark IS NULL OR t.{m} > mk.mark))"""


def _raw_snapshot(table: schemas.RawTable) -> str:
    cols = [f"CASE WHEN isnan({n}) THEN NULL ELSE {n} END AS {n}" if n in table.score_columns
            else n for n, _ in table.stored_columns]
    return f"raw_{table.name} AS (SELECT {', '.join(cols)}, {RUN_TS} AS {table.stamp_column} FROM {table.name})"


RAW_CTES = ",\n".join([_raw_incremental(t) for t in schemas.INCREMENTAL_SOURCES]
                      + [_raw_snapshot(t) for t in (schemas.CLINICS, schemas.CLINICIANS,
                                                     schemas.BILLING)])

STAGING_CTES = """
stg_patients AS (
  SELECT patient_id, trim(first_name) AS first_name, trim(last_name) AS last_name, date_of_birth,
         upper(trim(gender)) AS gender, lower(trim(email)) AS email, trim(phone) AS phone,
         clinic_id, coalesce(is_active, true) AS is_active, created_at, updated_at
  FROM raw_patients WHERE patient_id IS NOT NULL),
stg_appointments AS (
  SELECT appointment_id, patient_id, clinic_id, clinician_id, appointment_date,
         lower(trim(appointment_type)) AS appointment_type, lower(trim(status)) AS status,
         coalesce(duration_minutes, 30) AS duration_minutes, created_at
  FROM raw_appointments WHERE appointment_id IS NOT NULL),
stg_sleep_studies AS (
  SELECT study_id, patient_id, clinic_id, clinician_id, study_date,
         lower(trim(study_type)) AS study_type, lower(trim(status)) AS status,
         ahi_score, odi_score, spo2_nadir, report_generated_at, created_at
  FROM raw_sleep_studies WHERE study_id IS NOT NULL),
stg_clinician_notes AS (
  SELECT note_id, patient_id, clinician_id, appointment_id, note_date,
         lower(trim(note_type)) AS note_type, trim(content) AS content, created_at
  FROM raw_clinician_notes WHERE note_id IS NOT NULL AND patient_id IS NOT NULL),
stg_billing AS (
  SELECT billing_id, patient_id, clinic_id, appointment_id, service_date,
         upper(trim(service_code)) AS service_code, trim(service_description) AS service_description,
         amount, trim(insurance_provider) AS insurance_provider,
         lower(trim(billing_status)) AS billing_status, trim(billing_month) AS billing_month, created_at
  FROM raw_billing WHERE billing_id IS NOT NULL AND amount > 0)"""

STAR_CTES = f"""
dim_clinics AS (
  SELECT md5(clinic_id) AS clinic_sk, clinic_id, clinic_name, city, province, true AS is_active,
         {RUN_TS} AS built_at
  FROM raw_clinics WHERE clinic_id IS NOT NULL),
dim_clinicians AS (
  SELECT md5(c.clinician_id) AS clinician_sk, c.clinician_id, trim(c.first_name) AS first_name,
         trim(c.last_name) AS last_name, trim(c.first_name) || ' ' || trim(c.last_name) AS full_name,
         c.specialty, c.clinic_id, d.clinic_sk, true AS is_active, {RUN_TS} AS built_at
  FROM raw_clinicians c LEFT JOIN dim_clinics d ON c.clinic_id = d.clinic_id
  WHERE c.clinician_id IS NOT NULL),
dim_patients AS (
  SELECT md5(p.patient_id) AS patient_sk, p.patient_id, p.first_name, p.last_name,
         p.first_name || ' ' || p.last_name AS full_name, p.date_of_birth,
         CAST(year({AS_OF}) - year(p.date_of_birth) AS BIGINT) AS age, p.gender,
         sha256(p.email) AS email_hash, sha256(regexp_replace(p.phone, '[^0-9]', '', 'g')) AS phone_hash,
         p.clinic_id, d.clinic_sk, p.is_active, p.created_at, p.updated_at, {RUN_TS} AS built_at
  FROM stg_patients p LEFT JOIN dim_clinics d ON p.clinic_id = d.clinic_id),
led AS (
  SELECT *,
    lead(appointment_date) OVER w AS next_appointment_date,
    lead(appointment_type) OVER w AS next_appointment_type
  FROM stg_appointments
  WINDOW w AS (PARTITION BY patient_id ORDER BY appointment_date ASC NULLS LAST,
               appointment_id ASC NULLS FIRST, appointment_type ASC NULLS FIRST)),
fct_appointments AS (
  SELECT md5(a.appointment_id) AS appointment_sk, a.appointment_id, p.patient_sk, c.clinic_sk,
         cl.clinician_sk, a.appointment_date, CAST(date_trunc('month', a.appointment_date) AS DATE)
         AS appointment_month, a.appointment_type, a.status, a.duration_minutes,
         a.status = 'completed' AS is_completed,
         a.appointment_type IN ('follow_up', 'cpap_followup') AS is_follow_up,
         a.next_appointment_date,
         CAST(a.next_appointment_date - a.appointment_date AS BIGINT) AS days_to_next_appointment,
         coalesce(a.next_appointment_date - a.appointment_date <= 30, false) AS has_follow_up_within_30d,
         a.created_at, {RUN_TS} AS built_at
  FROM led a
  LEFT JOIN (SELECT patient_id, patient_sk FROM dim_patients) p ON a.patient_id = p.patient_id
  LEFT JOIN (SELECT clinic_id, clinic_sk FROM dim_clinics) c ON a.clinic_id = c.clinic_id
  LEFT JOIN (SELECT clinician_id, clinician_sk FROM dim_clinicians) cl
         ON a.clinician_id = cl.clinician_id),
fct_sleep_studies AS (
  SELECT md5(s.study_id) AS study_sk, s.study_id, p.patient_sk, c.clinic_sk, cl.clinician_sk,
         s.study_date, CAST(date_trunc('month', s.study_date) AS DATE) AS study_month,
         s.study_type, s.status, s.status = 'completed' AS is_completed,
         s.ahi_score, s.odi_score, s.spo2_nadir,
         CASE WHEN s.ahi_score IS NULL THEN 'unknown' WHEN s.ahi_score < 5 THEN 'normal'
              WHEN s.ahi_score < 15 THEN 'mild' WHEN s.ahi_score < 30 THEN 'moderate'
              ELSE 'severe' END AS severity_category,
         s.report_generated_at,
         CAST(CAST(s.report_generated_at AS DATE) - s.study_date AS BIGINT) AS days_to_report,
         s.created_at, {RUN_TS} AS built_at
  FROM stg_sleep_studies s
  LEFT JOIN (SELECT patient_id, patient_sk FROM dim_patients) p ON s.patient_id = p.patient_id
  LEFT JOIN (SELECT clinic_id, clinic_sk FROM dim_clinics) c ON s.clinic_id = c.clinic_id
  LEFT JOIN (SELECT clinician_id, clinician_sk FROM dim_clinicians) cl
         ON s.clinician_id = cl.clinician_id)"""


def _rate(n: str, d: str) -> str:
    return f"CASE WHEN ({d}) > 0 THEN (20000 * ({n}) + ({d})) // (2 * ({d})) / 10000.0 END"


METRIC_CTES = f"""
monthly_appointment_counts AS (
  SELECT clinic_sk, appointment_month, count(*) AS total_appointments,
         count(*) FILTER (WHERE is_completed) AS completed_appointments,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled_appointments,
         count(*) FILTER (WHERE status = 'no_show') AS no_show_appointments,
         count(*) FILTER (WHERE is_completed AND has_follow_up_within_30d) AS patients_with_followup_30d,
         count(*) FILTER (WHERE is_completed) AS patients_needing_followup
  FROM fct_appointments GROUP BY ALL),
monthly_study_counts AS (
  SELECT clinic_sk, study_month, count(*) AS total_studies,
         count(*) FILTER (WHERE is_completed) AS completed_studies
  FROM fct_sleep_studies GROUP BY ALL),
monthly_billing_totals AS (
  SELECT d.clinic_sk, CAST(date_trunc('month', b.service_date) AS DATE) AS billing_month,
         CAST(sum(CAST(b.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_billed_amount,
         CAST(coalesce(sum(CAST(b.amount AS DECIMAL(18,2))) FILTER (
             WHERE b.billing_status IN ('paid', 'approved')), 0) AS DOUBLE) AS total_collected_amount
  FROM stg_billing b JOIN dim_clinics d ON b.clinic_id = d.clinic_id GROUP BY ALL),
spine AS (
  SELECT clinic_sk, appointment_month AS month_date FROM monthly_appointment_counts
  UNION SELECT clinic_sk, study_month FROM monthly_study_counts),
mart_clinic_monthly_metrics AS (
  SELECT s.clinic_sk, c.clinic_id, c.clinic_name, c.city, c.province, s.month_date,
         strftime(s.month_date, '%Y-%m') AS month_year,
         coalesce(a.total_appointments, 0) AS total_appointments,
         coalesce(a.completed_appointments, 0) AS completed_appointments,
         coalesce(a.cancelled_appointments, 0) AS cancelled_appointments,
         coalesce(a.no_show_appointments, 0) AS no_show_appointments,
         {_rate('coalesce(a.completed_appointments, 0)', 'coalesce(a.total_appointments, 0)')}
           AS appointment_completion_rate,
         coalesce(t.total_studies, 0) AS total_studies,
         coalesce(t.completed_studies, 0) AS completed_studies,
         {_rate('coalesce(t.completed_studies, 0)', 'coalesce(t.total_studies, 0)')}
           AS study_completion_rate,
         coalesce(a.patients_with_followup_30d, 0) AS patients_with_followup_30d,
         coalesce(a.patients_needing_followup, 0) AS patients_needing_followup,
         {_rate('coalesce(a.patients_with_followup_30d, 0)', 'coalesce(a.patients_needing_followup, 0)')}
           AS followup_compliance_rate,
         coalesce(b.total_billed_amount, 0) AS total_billed_amount,
         coalesce(b.total_collected_amount, 0) AS total_collected_amount,
         {RUN_TS} AS built_at
  FROM spine s JOIN dim_clinics c ON s.clinic_sk = c.clinic_sk
  LEFT JOIN monthly_appointment_counts a
         ON s.clinic_sk = a.clinic_sk AND s.month_date = a.appointment_month
  LEFT JOIN monthly_study_counts t ON s.clinic_sk = t.clinic_sk AND s.month_date = t.study_month
  LEFT JOIN monthly_billing_totals b ON s.clinic_sk = b.clinic_sk AND s.month_date = b.billing_month)"""

MODEL_CTES = "WITH " + RAW_CTES + "," + STAGING_CTES + "," + STAR_CTES + "," + METRIC_CTES + "\n"


def _select(body: str) -> str:
    return MODEL_CTES + body


STG_PATIENTS = _select("SELECT * FROM stg_patients")
STG_APPOINTMENTS = _select("SELECT * FROM stg_appointments")
STG_SLEEP_STUDIES = _select("SELECT * FROM stg_sleep_studies")
STG_CLINICIAN_NOTES = _select("SELECT * FROM stg_clinician_notes")
STG_BILLING = _select("SELECT * FROM stg_billing")
DIM_CLINICS = _select("SELECT * FROM dim_clinics")
DIM_CLINICIANS = _select("SELECT * FROM dim_clinicians")
DIM_PATIENTS = _select("SELECT * FROM dim_patients")
FCT_APPOINTMENTS = _select("SELECT * FROM fct_appointments")
FCT_SLEEP_STUDIES = _select("SELECT * FROM fct_sleep_studies")
NEXT_APPOINTMENT_LEAD = _select(
    "SELECT appointment_id, patient_id, appointment_date, appointment_type, next_appointment_date,"
    " next_appointment_type FROM led")
MONTHLY_APPOINTMENT_COUNTS = _select("SELECT * FROM monthly_appointment_counts")
MONTHLY_STUDY_COUNTS = _select("SELECT * FROM monthly_study_counts")
MONTHLY_BILLING_TOTALS = _select("SELECT * FROM monthly_billing_totals")
MART_CLINIC_MONTHLY_METRICS = _select(
    "SELECT * FROM mart_clinic_monthly_metrics ORDER BY clinic_id, month_date NULLS LAST")

CARE_GAPS = _select(f"""
SELECT appointment_id, patient_id, clinic_id, appointment_date, next_appointment_date,
       CAST({AS_OF} - (appointment_date + 30) AS BIGINT) AS days_overdue
FROM led
WHERE patient_id IS NOT NULL AND appointment_date IS NOT NULL AND status = 'completed'
  AND appointment_date + 30 < {AS_OF}
  AND (next_appointment_date IS NULL OR next_appointment_date > appointment_date + 30)""")

DISTINCT_PATIENTS_MONTHLY = _select("""
SELECT clinic_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month_date,
       count(DISTINCT patient_id) AS patients_seen, count(*) AS visits
FROM stg_appointments
WHERE status = 'completed' AND patient_id IS NOT NULL AND appointment_date IS NOT NULL
GROUP BY ALL""")

CLINICIAN_MONTHLY_WORKLOAD = _select("""
SELECT clinician_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month_date,
       count(*) AS appointments, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'no_show') AS no_shows,
       CAST(coalesce(sum(duration_minutes) FILTER (WHERE status = 'completed'), 0) AS BIGINT)
         AS completed_minutes,
       count(DISTINCT patient_id) FILTER (WHERE status = 'completed') AS distinct_patients
FROM stg_appointments
WHERE clinician_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY ALL""")

BILLING_MONTH_MISMATCH = _select("""
SELECT billing_id, service_date, billing_month, strftime(service_date, '%Y-%m') AS expected_month
FROM stg_billing
WHERE billing_month IS DISTINCT FROM strftime(service_date, '%Y-%m')""")

NO_SHOW_RATE_BY_LEAD_TIME = _select(f"""
SELECT appointment_type,
       CASE WHEN lead_days < 0 THEN 'negative' WHEN lead_days <= 7 THEN '0-7'
            WHEN lead_days <= 14 THEN '8-14' WHEN lead_days <= 30 THEN '15-30'
            WHEN lead_days <= 60 THEN '31-60' ELSE '61+' END AS lead_bucket,
       count(*) AS appointments, count(*) FILTER (WHERE status = 'no_show') AS no_shows,
       {_rate("count(*) FILTER (WHERE status = 'no_show')", "count(*)")} AS no_show_rate
FROM (
  SELECT appointment_type, status, appointment_date - CAST(created_at AS DATE) AS lead_days
  FROM stg_appointments
  WHERE status IN ('completed', 'no_show') AND appointment_date IS NOT NULL
    AND created_at IS NOT NULL) b
GROUP BY ALL""")

STALE_SCHEDULED_APPOINTMENTS = _select(f"""
SELECT appointment_id, r.p AS patient_id, r.c AS clinic_id, r.d AS appointment_date,
       CAST({AS_OF} - r.d AS BIGINT) AS days_past
FROM (
  SELECT appointment_id,
         min({{'d': appointment_date, 'p': patient_id, 'c': clinic_id}}) FILTER (
           WHERE status = 'scheduled' AND appointment_date < {AS_OF}) AS r,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 'scheduled') AS others
  FROM stg_appointments GROUP BY appointment_id) s
WHERE r IS NOT NULL AND others = 0""")

HIGH_WATER_MARK = """
SELECT 'patients' AS source_name, max(updated_at) AS mark FROM patients
UNION ALL SELECT 'appointments', max(created_at) FROM appointments
UNION ALL SELECT 'sleep_studies', max(created_at) FROM sleep_studies
UNION ALL SELECT 'clinician_notes', max(created_at) FROM clinician_notes"""

LOAD_SUMMARY = """
SELECT ingested_at AS run_at, source_name, count(*) AS attempts,
       CAST(sum(coalesce(rows_ingested, 0)) AS BIGINT) AS rows_ingested,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'success') AS failed_attempts,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'success') = 0 AS all_succeeded
FROM ingestion_log GROUP BY GROUPING SETS ((ingested_at, source_name), (ingested_at))"""

CARE_EPISODES = _select("""
, one AS (
  SELECT appointment_id, min({'d': appointment_date, 'p': patient_id, 's': status}) AS r
  FROM stg_appointments WHERE patient_id IS NOT NULL AND appointment_date IS NOT NULL
  GROUP BY appointment_id),
days AS (
  SELECT r.p AS patient_id, r.d AS day, count(*) AS n,
         count(*) FILTER (WHERE r.s = 'completed') AS done
  FROM one GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(day) OVER (PARTITION BY patient_id ORDER BY day) IS NULL
                   OR day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) > 30
                 THEN 1 ELSE 0 END AS new_episode
  FROM days),
numbered AS (
  SELECT *, sum(new_episode) OVER (PARTITION BY patient_id ORDER BY day
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
  FROM marked)
SELECT patient_id, CAST(episode_no AS BIGINT) AS episode_no, min(day) AS start_date,
       max(day) AS end_date, CAST(sum(n) AS BIGINT) AS appointments,
       CAST(sum(done) AS BIGINT) AS completed, CAST(max(day) - min(day) AS BIGINT) AS span_days
FROM numbered GROUP BY patient_id, episode_no""")

COHORT_RETENTION = _select(f"""
, visits AS (
  SELECT DISTINCT patient_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month
  FROM stg_appointments
  WHERE status = 'completed' AND patient_id IS NOT NULL AND appointment_date IS NOT NULL),
cohort AS (SELECT patient_id, min(month) AS cohort_month FROM visits GROUP BY patient_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
grid AS (SELECT cohort_month, cohort_size, range AS months_after FROM sizes, range(0, 7)),
active AS (
  SELECT c.cohort_month, datediff('month', c.cohort_month, v.month) AS months_after,
         count(*) AS active_patients
  FROM visits v JOIN cohort c USING (patient_id) GROUP BY ALL)
SELECT g.cohort_month, CAST(g.months_after AS BIGINT) AS months_after, g.cohort_size,
       coalesce(a.active_patients, 0) AS active_patients,
       {_rate('coalesce(a.active_patients, 0)', 'g.cohort_size')} AS retention
FROM grid g LEFT JOIN active a USING (cohort_month, months_after)""")

def _drift(source: str, column: str, kind: str, coded: bool) -> str:
    nan = f" OR isnan({column})" if kind == "double" else ""
    head = f"""SELECT '{source}' AS source_name, '{column}' AS column_name, m.month, m.n,
  (SELECT count(*) FROM {source} s WHERE date_trunc('month', received_at) = m.month AND ({column} IS NULL{nan})) AS nulls"""
    months = f"""(SELECT month, n, lag(month) OVER (ORDER BY month) AS before, lag(n) OVER (ORDER BY month) AS n_before
  FROM (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS n FROM {source} GROUP BY 1))"""
    if not coded:
        return f"{head}, CAST(NULL AS BIGINT) AS new_values, CAST(NULL AS DOUBLE) AS distance FROM {months} m"
    counts = f"(SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, {column} AS value, count(*) AS n FROM {source} GROUP BY ALL)"
    return f"""{head}, d.new_values, d.distance FROM {months} m LEFT JOIN (
  SELECT m.month, count(*) FILTER (v.value IS NOT NULL AND v.first = m.month) AS new_values,
         round(sum(abs(coalesce(a.n, 0) / m.n - coalesce(b.n, 0) / m.n_before)) / 2, 6) AS distance
  FROM {months} m CROSS JOIN (SELECT value, min(month) AS first FROM {counts} GROUP BY value) v
  LEFT JOIN {counts} a ON a.month = m.month AND a.value IS NOT DISTINCT FROM v.value
  LEFT JOIN {counts} b ON b.month = m.before AND b.value IS NOT DISTINCT FROM v.value
  WHERE m.before IS NOT NULL GROUP BY m.month) d ON d.month = m.month"""


SOURCE_DRIFT_REPORT = " UNION ALL ".join(
    _drift(t.name, f.name, f.dataType.typeName(),
           f.name in ("gender", "clinic_id", "appointment_type", "study_type", "note_type", "status"))
    for t in schemas.INCREMENTAL_SOURCES for f in t.landing_schema)

THERAPY_OUTCOME = _select("""
, visits AS (
  SELECT patient_id, appointment_date, clinic_id FROM stg_appointments
  WHERE appointment_type = 'cpap_followup' AND status = 'completed'
    AND patient_id IS NOT NULL AND appointment_date IS NOT NULL),
therapy AS (
  SELECT patient_id, appointment_date AS start, min(clinic_id) AS clinic_id FROM visits
  GROUP BY patient_id, appointment_date
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY appointment_date) = 1),
studies AS (
  SELECT t.clinic_id, t.start, s.patient_id, s.study_date, s.study_id, s.ahi_score,
         CASE WHEN s.ahi_score < 5 THEN 1 WHEN s.ahi_score < 15 THEN 2 WHEN s.ahi_score < 30 THEN 3 ELSE 4 END AS band
  FROM stg_sleep_studies s JOIN therapy t USING (patient_id)
  WHERE s.status = 'completed' AND s.study_date IS NOT NULL AND s.ahi_score IS NOT NULL),
before AS (
  SELECT * FROM studies WHERE study_date <= start
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY study_date DESC, study_id, ahi_score) = 1),
after AS (
  SELECT * FROM studies WHERE study_date > start
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY study_date, study_id, ahi_score) = 1)
SELECT b.clinic_id, ['normal', 'mild', 'moderate', 'severe'][b.band] AS severity_before, count(*) AS patients,
       count(*) FILTER (a.band < b.band) AS improved, count(*) FILTER (a.band > b.band) AS worsened,
       avg(b.ahi_score) AS mean_ahi_before, avg(a.ahi_score) AS mean_ahi_after
FROM before b JOIN after a USING (patient_id) GROUP BY b.clinic_id, b.band""")

# each drop-out time is compared with every patient of the clinic
THERAPY_PERSISTENCE = _select(f"""
, visits AS (
  SELECT DISTINCT patient_id, appointment_date AS day FROM stg_appointments
  WHERE status = 'completed' AND patient_id IS NOT NULL AND appointment_date < {AS_OF}),
therapy AS (
  SELECT patient_id, appointment_date AS start, min(clinic_id) AS clinic_id FROM stg_appointments
  WHERE status = 'completed' AND patient_id IS NOT NULL AND appointment_date < {AS_OF}
    AND appointment_type = 'cpap_followup'
  GROUP BY patient_id, appointment_date
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY appointment_date) = 1),
ends AS (
  SELECT t.patient_id, min(v.day) AS left_on FROM therapy t JOIN visits v USING (patient_id)
  WHERE v.day >= t.start AND v.day < {AS_OF} - 180 AND NOT EXISTS (
    SELECT 1 FROM visits n WHERE n.patient_id = v.patient_id AND n.day > v.day AND n.day <= v.day + 180)
  GROUP BY t.patient_id),
spans AS (
  SELECT coalesce(t.clinic_id, '') AS clinic, t.clinic_id, e.left_on IS NOT NULL AS dropped,
         CAST(coalesce(e.left_on, {AS_OF} - 180) - t.start AS BIGINT) AS days
  FROM therapy t LEFT JOIN ends e USING (patient_id) WHERE t.start < {AS_OF} - 180),
times AS (
  SELECT d.clinic, any_value(d.clinic_id) AS clinic_id, d.days, any_value(d.dropouts) AS dropouts, count(*) AS at_risk
  FROM (SELECT clinic, clinic_id, days, count(*) AS dropouts FROM spans WHERE dropped GROUP BY ALL) d
  JOIN spans s ON s.clinic = d.clinic AND s.days >= d.days GROUP BY d.clinic, d.days)
SELECT any_value(t.clinic_id) AS clinic_id, t.days, any_value(t.at_risk) AS at_risk, any_value(t.dropouts) AS dropouts,
       product(1 - e.dropouts / e.at_risk) AS persistence
FROM times t JOIN times e ON e.clinic = t.clinic AND e.days <= t.days GROUP BY t.clinic, t.days""")

STUDY_TO_THERAPY_DAYS = _select("""
, first_study AS (
  SELECT patient_id, min(study_date) AS first_study_date FROM stg_sleep_studies
  WHERE status = 'completed' AND patient_id IS NOT NULL AND study_date IS NOT NULL
  GROUP BY patient_id),
therapy AS (
  SELECT f.patient_id, min(a.appointment_date) AS first_therapy_date
  FROM first_study f JOIN stg_appointments a ON a.patient_id = f.patient_id
  WHERE a.appointment_type = 'cpap_followup' AND a.status = 'completed'
    AND a.appointment_date >= f.first_study_date
  GROUP BY f.patient_id)
SELECT f.patient_id, f.first_study_date, t.first_therapy_date,
       CAST(t.first_therapy_date - f.first_study_date AS BIGINT) AS days_to_therapy
FROM first_study f LEFT JOIN therapy t USING (patient_id)""")

CARE_PATHWAY_FUNNEL = _select(f"""
, consults AS (
  SELECT patient_id, appointment_date, clinic_id FROM stg_appointments
  WHERE status = 'completed' AND appointment_type = 'initial_consult'
    AND patient_id IS NOT NULL AND appointment_date IS NOT NULL),
entry AS (
  SELECT c.patient_id, c.appointment_date AS entry_date, min(c.clinic_id) AS entry_clinic_id
  FROM consults c
  WHERE c.appointment_date = (SELECT min(appointment_date) FROM consults x
                              WHERE x.patient_id = c.patient_id)
  GROUP BY c.patient_id, c.appointment_date),
studied AS (
  SELECT e.patient_id, min(s.study_date) AS first_study
  FROM entry e JOIN stg_sleep_studies s ON s.patient_id = e.patient_id
  WHERE s.status = 'completed' AND s.study_date IS NOT NULL AND s.study_date >= e.entry_date
  GROUP BY e.patient_id),
treated AS (
  SELECT DISTINCT st.patient_id FROM studied st JOIN stg_appointments a
    ON a.patient_id = st.patient_id
  WHERE a.appointment_type = 'cpap_followup' AND a.status = 'completed'
    AND a.appointment_date >= st.first_study),
per AS (
  SELECT e.entry_clinic_id, CAST(date_trunc('month', e.entry_date) AS DATE) AS entry_month,
         st.first_study IS NOT NULL AS is_studied, t.patient_id IS NOT NULL AS is_treated
  FROM entry e LEFT JOIN studied st USING (patient_id) LEFT JOIN treated t USING (patient_id))
SELECT entry_clinic_id, entry_month, count(*) AS consulted,
       count(*) FILTER (WHERE is_studied) AS studied, count(*) FILTER (WHERE is_treated) AS treated,
       {_rate('count(*) FILTER (WHERE is_studied)', 'count(*)')} AS study_rate,
       {_rate('count(*) FILTER (WHERE is_treated)', 'count(*) FILTER (WHERE is_studied)')}
         AS treatment_rate
FROM per GROUP BY ALL""")

CLINICIAN_REVENUE = _select("""
, seen AS (SELECT appointment_id, min(clinician_id) AS clinician_id FROM stg_appointments
           GROUP BY appointment_id)
SELECT s.clinician_id, CAST(date_trunc('month', b.service_date) AS DATE) AS month_date,
       count(*) AS lines, CAST(sum(CAST(b.amount AS DECIMAL(18,2))) AS DOUBLE) AS billed,
       CAST(coalesce(sum(CAST(b.amount AS DECIMAL(18,2))) FILTER (
           WHERE b.billing_status IN ('paid', 'approved')), 0) AS DOUBLE) AS collected
FROM stg_billing b LEFT JOIN seen s ON b.appointment_id = s.appointment_id
GROUP BY ALL""")

INSURER_COLLECTION_RATES = _select(f"""
, sums AS (
  SELECT insurance_provider, CAST(date_trunc('month', service_date) AS DATE) AS month_date,
         count(*) AS lines, sum(CAST(amount AS DECIMAL(18,2))) AS billed,
         coalesce(sum(CAST(amount AS DECIMAL(18,2))) FILTER (
           WHERE billing_status IN ('paid', 'approved')), 0) AS collected,
         coalesce(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE billing_status = 'denied'), 0)
           AS denied,
         coalesce(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE billing_status = 'pending'), 0)
           AS pending
  FROM stg_billing GROUP BY ALL)
SELECT insurance_provider, month_date, lines, CAST(billed AS DOUBLE) AS billed,
       CAST(collected AS DOUBLE) AS collected, CAST(denied AS DOUBLE) AS denied,
       CAST(pending AS DOUBLE) AS pending,
       {_rate('CAST(collected * 100 AS BIGINT)', 'CAST(billed * 100 AS BIGINT)')} AS collection_rate
FROM sums""")

BILLING_RECONCILIATION = _select("""
, visits AS (SELECT appointment_id, bool_or(coalesce(status = 'completed', false)) AS completed
             FROM stg_appointments GROUP BY appointment_id)
SELECT CASE WHEN v.appointment_id IS NULL THEN 'unknown_appointment' ELSE 'not_completed' END
         AS issue, b.appointment_id, b.billing_id
FROM stg_billing b LEFT JOIN visits v ON b.appointment_id = v.appointment_id
WHERE v.appointment_id IS NULL OR NOT v.completed
UNION ALL
SELECT 'unbilled', v.appointment_id, NULL FROM visits v
WHERE v.completed AND NOT EXISTS (SELECT 1 FROM stg_billing b
                                  WHERE b.appointment_id = v.appointment_id)""")

SEVERITY_MIX_BY_CLINIC = _select(f"""
, counted AS (
  SELECT c.clinic_id, f.study_month,
         count(*) FILTER (WHERE severity_category = 'normal') AS normal,
         count(*) FILTER (WHERE severity_category = 'mild') AS mild,
         count(*) FILTER (WHERE severity_category = 'moderate') AS moderate,
         count(*) FILTER (WHERE severity_category = 'severe') AS severe,
         count(*) FILTER (WHERE severity_category = 'unknown') AS unknown
  FROM fct_sleep_studies f JOIN dim_clinics c ON f.clinic_sk = c.clinic_sk GROUP BY ALL)
SELECT *, normal + mild + moderate + severe + unknown AS studies,
       {_rate('severe', 'normal + mild + moderate + severe')} AS severe_share
FROM counted""")

REPORT_TURNAROUND_BY_CLINIC = _select(f"""
, base AS (
  SELECT clinic_sk, study_month, days_to_report,
         row_number() OVER (PARTITION BY clinic_sk, study_month ORDER BY days_to_report) AS rn,
         count(*) OVER (PARTITION BY clinic_sk, study_month) AS n
  FROM fct_sleep_studies
  WHERE is_completed AND days_to_report IS NOT NULL AND clinic_sk IS NOT NULL)
SELECT clinic_sk, study_month, count(*) AS reports,
       CAST(median(days_to_report) AS DOUBLE) AS median_days,
       CAST(min(days_to_report) FILTER (WHERE rn >= ceil(0.9 * n)) AS BIGINT) AS p90_days,
       CAST(max(days_to_report) AS BIGINT) AS max_days,
       {_rate('count(*) FILTER (WHERE days_to_report > 7)', 'count(*)')} AS late_share
FROM base GROUP BY ALL""")

PROVINCE_MONTHLY_ROLLUP = _select(f"""
, m AS (SELECT * FROM mart_clinic_monthly_metrics WHERE month_date IS NOT NULL),
g AS (
  SELECT province, month_date, false AS is_total, count(*) AS clinics,
         sum(total_appointments) AS ta, sum(completed_appointments) AS ca,
         sum(total_studies) AS ts, sum(completed_studies) AS cs,
         sum(patients_with_followup_30d) AS pf, sum(patients_needing_followup) AS pn,
         sum(CAST(total_billed_amount AS DECIMAL(18,2))) AS billed,
         sum(CAST(total_collected_amount AS DECIMAL(18,2))) AS collected
  FROM m GROUP BY province, month_date
  UNION ALL
  SELECT NULL, month_date, true, count(*), sum(total_appointments), sum(completed_appointments),
         sum(total_studies), sum(completed_studies), sum(patients_with_followup_30d),
         sum(patients_needing_followup), sum(CAST(total_billed_amount AS DECIMAL(18,2))),
         sum(CAST(total_collected_amount AS DECIMAL(18,2)))
  FROM m GROUP BY month_date)
SELECT province, month_date, is_total, clinics, CAST(ta AS BIGINT), CAST(ca AS BIGINT),
       CAST(ts AS BIGINT), CAST(cs AS BIGINT), CAST(pf AS BIGINT), CAST(pn AS BIGINT),
       CAST(billed AS DOUBLE), CAST(collected AS DOUBLE),
       {_rate('ca', 'ta')}, {_rate('cs', 'ts')}, {_rate('pf', 'pn')}
FROM g""")

TOP_CLINICS_BY_COLLECTED = _select("""
, ranked AS (
  SELECT billing_month, clinic_sk, total_collected_amount, total_billed_amount,
         row_number() OVER (PARTITION BY billing_month
                            ORDER BY total_collected_amount DESC, clinic_sk ASC) AS rank
  FROM monthly_billing_totals WHERE billing_month IS NOT NULL)
SELECT r.billing_month, CAST(r.rank AS BIGINT) AS rank, r.clinic_sk,
       (SELECT min(clinic_id) FROM dim_clinics d WHERE d.clinic_sk = r.clinic_sk) AS clinic_id,
       r.total_collected_amount, r.total_billed_amount
FROM ranked r WHERE r.rank <= 3""")

LATEST_PATIENTS = """
SELECT patient_id, arg_max({'first_name': trim(first_name), 'last_name': trim(last_name),
         'date_of_birth': date_of_birth, 'gender': upper(trim(gender)), 'email': lower(trim(email)),
         'phone': trim(phone), 'clinic_id': clinic_id, 'is_active': coalesce(is_active, true),
         'created_at': created_at, 'updated_at': updated_at},
       {'u': coalesce(updated_at, TIMESTAMP '0001-01-01'), 'r': received_at,
        'c': coalesce(created_at, TIMESTAMP '0001-01-01')}) AS v
FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id"""
LATEST_PATIENTS = ("SELECT patient_id, v.first_name, v.last_name, v.date_of_birth, v.gender, "
                   "v.email, v.phone, v.clinic_id, v.is_active, v.created_at, v.updated_at FROM ("
                   + LATEST_PATIENTS + ")")

PATIENT_HISTORY_SCD2 = """
WITH v AS (
  SELECT patient_id, updated_at,
         arg_max({'clinic_id': clinic_id, 'email': lower(trim(email)), 'phone': trim(phone),
                  'is_active': coalesce(is_active, true)}, received_at) AS r
  FROM patients WHERE patient_id IS NOT NULL AND updated_at IS NOT NULL
  GROUP BY patient_id, updated_at)
SELECT patient_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY updated_at) AS BIGINT) AS version_no,
       r.clinic_id, r.email, r.phone, r.is_active, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY patient_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY patient_id ORDER BY updated_at) IS NULL AS is_current
FROM v"""

DUPLICATE_DELIVERIES = " UNION ALL ".join(
    f"""SELECT '{t.name}' AS source_name, CAST({t.id_column} AS VARCHAR) AS record_id,
               count(*) AS copies, count(DISTINCT received_at) AS deliveries,
               min(received_at) AS first_received_at, max(received_at) AS last_received_at
        FROM {t.name} GROUP BY {', '.join(n for n, _ in t.columns)} HAVING count(*) > 1"""
    for t in schemas.INCREMENTAL_SOURCES)

INGESTION_FAILURE_REPORT = f"""
WITH base AS (
  SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS month_date,
         status IS DISTINCT FROM 'success' AS failed FROM ingestion_log),
counts AS (
  SELECT source_name, month_date, count(*) AS attempts, count(*) FILTER (WHERE failed) AS failures
  FROM base GROUP BY ALL),
lines AS (
  SELECT source_name, month_date, split_part(error_message, chr(10), 1) AS line, count(*) AS n
  FROM base WHERE failed AND error_message IS NOT NULL GROUP BY ALL),
top AS (
  SELECT source_name, month_date, arg_min(line, {{'n': -n, 'line': line}}) AS top_error
  FROM lines GROUP BY ALL),
islands AS (
  SELECT source_name, month_date,
         row_number() OVER (PARTITION BY source_name, month_date ORDER BY log_id)
         - row_number() OVER (PARTITION BY source_name, month_date, failed ORDER BY log_id) AS island,
         failed
  FROM base),
streaks AS (
  SELECT source_name, month_date, max(len) AS longest_streak FROM (
    SELECT source_name, month_date, island, count(*) AS len FROM islands WHERE failed GROUP BY ALL)
  GROUP BY ALL)
SELECT c.source_name, c.month_date, c.attempts, c.failures,
       {_rate('c.failures', 'c.attempts')} AS failure_rate, t.top_error,
       CAST(coalesce(s.longest_streak, 0) AS BIGINT) AS longest_streak
FROM counts c LEFT JOIN top t USING (source_name, month_date)
LEFT JOIN streaks s USING (source_name, month_date)"""

MASKED_DIM_PATIENTS = _select("""
SELECT patient_sk, patient_id, first_name, last_name, full_name, CAST(NULL AS DATE) AS date_of_birth,
       age, gender, '****MASKED****' AS email_hash, '****MASKED****' AS phone_hash, clinic_id,
       clinic_sk, is_active, created_at, updated_at, built_at
FROM dim_patients""")

PARSE_TEMPORAL = f"""
SELECT note_id, note_date AS note_text, {_note_ts('note_date')} AS note_ts,
       note_date IS NULL OR ({_note_ts('note_date')}) IS NOT NULL AS parsed_ok
FROM clinician_notes"""

NAN_TO_NULL = """
SELECT study_id, patient_id, clinic_id, clinician_id, study_date, study_type, status,
       CASE WHEN isnan(ahi_score) THEN NULL ELSE ahi_score END AS ahi_score,
       CASE WHEN isnan(odi_score) THEN NULL ELSE odi_score END AS odi_score,
       CASE WHEN isnan(spo2_nadir) THEN NULL ELSE spo2_nadir END AS spo2_nadir,
       report_generated_at, created_at, received_at
FROM sleep_studies"""

FILTER_INCREMENTAL = """
SELECT * FROM appointments WHERE created_at > TIMESTAMP '2024-06-30 12:00:00'"""

CHECK_NO_FUTURE_APPOINTMENTS = _select(f"""
SELECT appointment_id, appointment_date, status, {AS_OF} AS as_of FROM fct_appointments
WHERE appointment_date > {AS_OF}""")

CHECK_RATES_IN_RANGE = _select("""
SELECT clinic_id, month_year, appointment_completion_rate, study_completion_rate,
       followup_compliance_rate
FROM mart_clinic_monthly_metrics
WHERE appointment_completion_rate NOT BETWEEN 0 AND 1 OR study_completion_rate NOT BETWEEN 0 AND 1
   OR followup_compliance_rate NOT BETWEEN 0 AND 1""")


def _checks_sql():
    from somnus.plans import checks
    not_null = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS failures "
        f"FROM {m}" for m, cols in checks.NOT_NULL for c in cols)
    unique = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS copies "
        f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for m, c in checks.UNIQUE)
    accepted = " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS rows "
        f"FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)}) "
        f"GROUP BY {c}" for m, c, values in checks.ACCEPTED_VALUES)
    relationships = " UNION ALL ".join(
        f"SELECT '{child}' AS model, '{c}' AS \"column\", CAST(x.{c} AS VARCHAR) AS value, "
        f"count(*) AS rows FROM {child} x WHERE x.{c} IS NOT NULL AND NOT EXISTS ("
        f"SELECT 1 FROM {parent} p WHERE p.{c} = x.{c}) GROUP BY x.{c}"
        for child, c, parent in checks.RELATIONSHIPS)
    return _select(not_null), _select(unique), _select(accepted), _select(relationships)


CHECK_NOT_NULL, CHECK_UNIQUE, CHECK_ACCEPTED_VALUES, CHECK_RELATIONSHIPS = _checks_sql()


def _conform_sql():
    parts = []
    for t in schemas.ALL_SOURCES:
        for c in t.not_null:
            parts.append(f"SELECT '{t.name}' AS table_name, CAST({t.id_column} AS VARCHAR) AS record_id, "
                         f"'{c}' AS column_name, 'not_null' AS rule, CAST(NULL AS BIGINT) AS length "
                         f"FROM {t.name} WHERE {c} IS NULL")
        for c, n in t.max_length.items():
            parts.append(f"SELECT '{t.name}', CAST({t.id_column} AS VARCHAR), '{c}', 'max_length', "
                         f"CAST(length({c}) AS BIGINT) FROM {t.name} WHERE length({c}) > {n}")
    return " UNION ALL ".join(parts)


CONFORM_TO_SCHEMA = _conform_sql()

MONTHLY_KPI_TREND = _select("""
, base AS (SELECT * FROM mart_clinic_monthly_metrics WHERE month_date IS NOT NULL),
months AS (
  SELECT clinic_sk, month_date,
         max({'a': appointment_completion_rate, 'f': followup_compliance_rate}) AS r
  FROM base GROUP BY ALL),
prev AS (
  SELECT clinic_sk, month_date,
         lag(month_date) OVER (PARTITION BY clinic_sk ORDER BY month_date) AS prev_month_date,
         lag(r) OVER (PARTITION BY clinic_sk ORDER BY month_date) AS p
  FROM months)
SELECT b.clinic_sk, b.clinic_id, b.month_date, b.appointment_completion_rate, p.prev_month_date,
       p.p.a AS prev_completion_rate,
       round(b.appointment_completion_rate - p.p.a, 4) AS completion_change,
       b.followup_compliance_rate, p.p.f AS prev_followup_rate,
       round(b.followup_compliance_rate - p.p.f, 4) AS followup_change
FROM base b JOIN prev p USING (clinic_sk, month_date)""")


def _late_arrivals_sql():
    parts = []
    for t in schemas.INCREMENTAL_SOURCES:
        viol = _violation(t)
        for c in t.temporal_text:
            viol += f" OR ({c} IS NOT NULL AND ({_note_ts(c)}) IS NULL)"
        m = t.mark_column
        parts.append(f"""
SELECT '{t.name}' AS source_name, received_at, count(*) AS rows_received,
       count(*) FILTER (WHERE kept) AS rows_kept, count(*) FILTER (WHERE NOT kept) AS rows_dropped,
       count(*) FILTER (WHERE NOT kept AND {m} IS NULL) AS dropped_null_mark,
       max(CAST(trunc((epoch_us(mark) - epoch_us({m})) / 3600000000.0) AS BIGINT))
         FILTER (WHERE NOT kept AND {m} IS NOT NULL)
         AS max_lateness_hours
FROM (
  SELECT t.*, mk.mark, NOT mk.failed AND (mk.mark IS NULL OR coalesce(t.{m} > mk.mark, false)) AS kept
  FROM {t.name} t JOIN (
    SELECT received_at, failed,
           max(CASE WHEN NOT failed THEN dmax END) OVER (
             ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT received_at, max({m}) AS dmax, bool_or({viol}) AS failed
          FROM {t.name} GROUP BY received_at)) mk USING (received_at))
GROUP BY received_at HAVING count(*) FILTER (WHERE NOT kept) > 0""")
    return " UNION ALL ".join(parts)


LATE_ARRIVALS = _late_arrivals_sql()

BILLING_LAG_BY_CLINIC = _select(f"""
, base AS (
  SELECT clinic_id, CAST(date_trunc('month', service_date) AS DATE) AS month_date,
         CAST(created_at AS DATE) - service_date AS lag_days
  FROM stg_billing WHERE service_date IS NOT NULL AND created_at IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY clinic_id, month_date ORDER BY lag_days) AS rn,
         count(*) OVER (PARTITION BY clinic_id, month_date) AS n
  FROM base)
SELECT clinic_id, month_date, count(*) AS lines, CAST(median(lag_days) AS DOUBLE) AS median_lag_days,
       CAST(min(lag_days) FILTER (WHERE rn >= ceil(0.9 * n)) AS BIGINT) AS p90_lag_days,
       {_rate('count(*) FILTER (WHERE lag_days > 14)', 'count(*)')} AS late_share
FROM ranked GROUP BY ALL""")

CLINICIAN_FOLLOW_UP_COMPLIANCE = _select(f"""
, counts AS (
  SELECT clinician_sk, appointment_month, count(*) AS completed_visits,
         count(*) FILTER (WHERE has_follow_up_within_30d) AS followed_up
  FROM fct_appointments WHERE is_completed AND clinician_sk IS NOT NULL GROUP BY ALL)
SELECT c.clinician_sk,
       (SELECT min(clinician_id) FROM dim_clinicians d WHERE d.clinician_sk = c.clinician_sk)
         AS clinician_id,
       c.appointment_month AS month_date, c.completed_visits, c.followed_up,
       {_rate('c.followed_up', 'c.completed_visits')} AS compliance_rate
FROM counts c""")

PENDING_STUDY_REPORTS = _select(f"""
SELECT study_id, clinic_sk, clinician_sk, study_date, CAST({AS_OF} - study_date AS BIGINT) AS days_waiting
FROM fct_sleep_studies
WHERE is_completed AND report_generated_at IS NULL AND study_date IS NOT NULL
  AND study_date <= {AS_OF}""")

SCAN_TABLE = "SELECT * FROM appointments"
DROP_OPTIONAL_COLUMNS = "SELECT * EXCLUDE (notes) FROM appointments"
STAMP_LOAD_TIME = _select("SELECT * FROM raw_clinics")
MATERIALIZE_MODEL = MART_CLINIC_MONTHLY_METRICS
ORDER_MART = MART_CLINIC_MONTHLY_METRICS
DIMENSION_KEY_LOOKUP = _select("""
SELECT a.appointment_id, a.patient_id, p.patient_sk
FROM stg_appointments a LEFT JOIN dim_patients p ON a.patient_id = p.patient_id""")
INNER_JOIN_CLINICS = _select("""
SELECT b.clinic_id, b.billing_id, b.service_date, b.amount, c.clinic_sk
FROM stg_billing b JOIN dim_clinics c ON b.clinic_id = c.clinic_id""")
SPINE_LEFT_JOIN = _select("""
SELECT clinic_sk, month_date, total_appointments, completed_appointments, cancelled_appointments,
       no_show_appointments, patients_with_followup_30d, patients_needing_followup, total_studies,
       completed_studies, total_billed_amount, total_collected_amount
FROM mart_clinic_monthly_metrics""")
CLINIC_MONTH_SPINE = _select("SELECT * FROM spine")
GUARDED_KPI_RATES = _select("""
SELECT clinic_sk, month_date, appointment_completion_rate, study_completion_rate,
       followup_compliance_rate
FROM mart_clinic_monthly_metrics""")
FOLLOW_UP_WITHIN_30D = _select("""
SELECT appointment_id, patient_id, appointment_date, next_appointment_date,
       coalesce(next_appointment_date - appointment_date <= 30, false) AS has_follow_up_within_30d
FROM led""")
SURROGATE_KEY = _select("SELECT appointment_id, md5(appointment_id) AS appointment_sk FROM stg_appointments")
NORMALIZE_TEXT = _select("""
SELECT appointment_id, appointment_type, status, lower(trim(appointment_type)), lower(trim(status)),
       trim(clinic_id), upper(trim(clinic_id))
FROM raw_appointments""")
DEFAULT_NULLS = _select("""
SELECT 'appointments', appointment_id, CAST(duration_minutes AS VARCHAR),
       CAST(coalesce(duration_minutes, 30) AS VARCHAR)
FROM raw_appointments
UNION ALL
SELECT 'patients', patient_id, CASE WHEN is_active THEN 'true' WHEN NOT is_active THEN 'false' END,
       CASE WHEN coalesce(is_active, true) THEN 'true' ELSE 'false' END
FROM raw_patients""")
FULL_NAME = _select("SELECT patient_id, first_name, last_name, first_name || ' ' || last_name FROM stg_patients")
HASH_EMAIL = _select("SELECT patient_id, email, sha256(email) FROM stg_patients")
HASH_PHONE = _select("""
SELECT patient_id, phone, sha256(regexp_replace(phone, '[^0-9]', '', 'g')) FROM stg_patients""")
AGE_IN_YEARS = _select(f"""
SELECT patient_id, date_of_birth, CAST(year({AS_OF}) - year(date_of_birth) AS BIGINT)
FROM stg_patients""")
DAYS_BETWEEN = _select("""
SELECT study_id, study_date, report_generated_at,
       CAST(CAST(report_generated_at AS DATE) - study_date AS BIGINT)
FROM stg_sleep_studies""")
MONTH_START = _select("""
SELECT appointment_id, appointment_date, CAST(date_trunc('month', appointment_date) AS DATE)
FROM stg_appointments""")
MONTH_LABEL = _select("""
SELECT appointment_id, appointment_date, CAST(date_trunc('month', appointment_date) AS DATE),
       strftime(appointment_date, '%Y-%m')
FROM stg_appointments""")
STATUS_FLAGS = _select("""
SELECT appointment_id, appointment_type, status, status = 'completed',
       appointment_type IN ('follow_up', 'cpap_followup')
FROM stg_appointments""")
SEVERITY_CATEGORY = _select("""
SELECT study_id, ahi_score,
       CASE WHEN ahi_score IS NULL THEN 'unknown' WHEN ahi_score < 5 THEN 'normal'
            WHEN ahi_score < 15 THEN 'mild' WHEN ahi_score < 30 THEN 'moderate' ELSE 'severe' END
FROM stg_sleep_studies""")
ACTIVE_FLAG = _select("""
SELECT 'clinics', clinic_id, true FROM raw_clinics
UNION ALL SELECT 'clinicians', clinician_id, true FROM raw_clinicians""")
BUILD_TIMESTAMP = _select(f"SELECT clinic_sk, {RUN_TS} FROM dim_clinics")
MASK_STRING = _select("SELECT patient_sk, '****MASKED****', '****MASKED****' FROM dim_patients")
MASK_DATE = _select("SELECT patient_sk, CAST(NULL AS DATE) FROM dim_patients")

PATIENT_TIMELINE = _select("""
SELECT patient_id, row_number() OVER w AS event_no, event_date, event_type, record_id, detail,
       event_date - lag(event_date) OVER w AS days_since_previous
FROM (SELECT patient_id, appointment_date AS event_date, 1 AS place, 'appointment' AS event_type,
             appointment_id AS record_id, status AS detail FROM stg_appointments
      UNION SELECT patient_id, study_date, 2, 'sleep_study', study_id, status FROM stg_sleep_studies
      UNION SELECT patient_id, CAST(note_date AS DATE), 3, 'note', note_id, note_type FROM stg_clinician_notes
      UNION SELECT patient_id, service_date, 4, 'billing', billing_id, billing_status FROM stg_billing)
WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY event_date, place, record_id, detail NULLS LAST)""")

VISITS_OUTSIDE_HOME_CLINIC = _select(f"""
SELECT home, month_date, count(*), count(*) FILTER (WHERE clinic_id <> home),
       {_rate('count(*) FILTER (WHERE clinic_id <> home)', 'count(*)')},
       any_value(top)
FROM (SELECT *, first_value(CASE WHEN clinic_id <> home THEN clinic_id END) OVER (
               PARTITION BY home, month_date ORDER BY clinic_id = home, n DESC, clinic_id) AS top
      FROM (SELECT v.*, h.home, CAST(date_trunc('month', v.appointment_date) AS DATE) AS month_date,
                   count(*) OVER (PARTITION BY h.home, date_trunc('month', v.appointment_date), v.clinic_id) AS n
            FROM (SELECT DISTINCT ON (appointment_id) * FROM stg_appointments
                  WHERE status = 'completed' AND appointment_date IS NOT NULL
                    AND clinic_id IN (SELECT clinic_id FROM dim_clinics)
                  ORDER BY appointment_id, appointment_date, clinic_id, patient_id NULLS FIRST) v,
                 LATERAL (SELECT arg_max(struct_pack(c := clinic_id), CASE WHEN valid_from <= v.appointment_date
                            THEN epoch_us(valid_from) ELSE -epoch_us(valid_from) - 10000000000000000 END).c AS home
                          FROM ({PATIENT_HISTORY_SCD2}) p(patient_id, version_no, clinic_id, email, phone, is_active,
                                                          valid_from, valid_to, is_current)
                          WHERE p.patient_id = v.patient_id) h
            WHERE h.home IS NOT NULL))
GROUP BY home, month_date""")

CLINIC_CAPACITY_UTILIZATION = _select(f"""
SELECT clinic_id, week_start, CAST(sum(booked) AS BIGINT), CAST(sum(available) AS BIGINT),
       {_rate('CAST(sum(booked) AS BIGINT)', 'CAST(sum(available) AS BIGINT)')}
FROM (
  SELECT clinic_id, CAST(date_trunc('week', appointment_date) AS DATE) AS week_start, duration_minutes AS booked,
         0 AS available
  FROM (SELECT DISTINCT * FROM stg_appointments)
  WHERE clinic_id IS NOT NULL AND appointment_date IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
  UNION ALL
  SELECT clinic_id, week_start, 0, sum(epoch_us(ends) - epoch_us(starts)) // 60000000
  FROM (SELECT clinic_id, clinician_id, week_start, min(starts) AS starts, max(ends) AS ends
        FROM (SELECT *, sum(CASE WHEN starts <= reach THEN 0 ELSE 1 END) OVER (
                       PARTITION BY clinic_id, clinician_id, week_start ORDER BY starts, ends ROWS UNBOUNDED PRECEDING) AS island
              FROM (SELECT *, max(ends) OVER (PARTITION BY clinic_id, clinician_id, week_start ORDER BY starts, ends
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
                    FROM (SELECT clinic_id, clinician_id, CAST(week AS DATE) AS week_start,
                                 greatest(starts_at, week) AS starts, least(ends_at, week + INTERVAL 7 DAY) AS ends
                          FROM (SELECT *, unnest(generate_series(date_trunc('week', starts_at)::TIMESTAMP,
                                                                 ends_at - INTERVAL 1 MICROSECOND, INTERVAL 7 DAY)) AS week
                                FROM (SELECT DISTINCT ON (shift_id) * FROM clinician_schedules
                                      ORDER BY shift_id, updated_at DESC NULLS LAST, received_at DESC,
                                               starts_at DESC NULLS LAST, ends_at DESC NULLS LAST, clinic_id DESC NULLS LAST,
                                               clinician_id DESC NULLS LAST, status DESC NULLS LAST)
                                WHERE lower(trim(status)) IS DISTINCT FROM 'cancelled' AND clinic_id IS NOT NULL
                                  AND clinician_id IS NOT NULL AND ends_at > starts_at))))
        GROUP BY clinic_id, clinician_id, week_start, island)
  GROUP BY clinic_id, week_start)
GROUP BY clinic_id, week_start""")

_CURRENT = """(
  SELECT a.appointment_id, patient_id, clinic_id, clinician_id, coalesce(m.new_date, appointment_date) AS appointment_date,
         appointment_type, coalesce(CASE o.kind WHEN 'rescheduled' THEN 'scheduled' ELSE o.kind END, status) AS status,
         duration_minutes, created_at, o.changed_at AS status_changed_at
  FROM (SELECT DISTINCT ON (appointment_id) * FROM stg_appointments
        ORDER BY appointment_id, created_at DESC NULLS LAST, patient_id DESC NULLS LAST, clinic_id DESC NULLS LAST,
                 clinician_id DESC NULLS LAST, appointment_date DESC NULLS LAST, appointment_type DESC NULLS LAST,
                 status DESC NULLS LAST, duration_minutes DESC NULLS LAST) a
  LEFT JOIN (SELECT DISTINCT ON (appointment_id) *, lower(trim(change_type)) AS kind FROM appointment_changes
             WHERE changed_at IS NOT NULL AND lower(trim(change_type)) IN ('cancelled', 'completed', 'no_show', 'rescheduled')
             ORDER BY appointment_id, changed_at DESC, change_id DESC, kind DESC) o ON a.appointment_id = o.appointment_id
  LEFT JOIN (SELECT DISTINCT ON (appointment_id) * FROM appointment_changes
             WHERE changed_at IS NOT NULL AND lower(trim(change_type)) = 'rescheduled' AND new_date IS NOT NULL
             ORDER BY appointment_id, changed_at DESC, change_id DESC, new_date DESC) m ON a.appointment_id = m.appointment_id)"""
APPLY_APPOINTMENT_CHANGES = _select(f"SELECT * FROM {_CURRENT}")

REMINDER_TIMING_EFFECT = _select(f"""
SELECT appointment_type, appointment_date - CAST(reminded AS DATE) AS days_before, count(*),
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM appointment_changes x
                                      WHERE x.appointment_id = v.appointment_id AND lower(trim(x.change_type)) = 'confirmed'
                                        AND x.changed_at >= coalesce(v.reminded, x.changed_at))),
       count(*) FILTER (WHERE status = 'cancelled'), count(*) FILTER (WHERE status = 'no_show'),
       {_rate("count(*) FILTER (WHERE status = 'no_show')", "count(*) FILTER (WHERE status <> 'cancelled')")}
FROM (SELECT c.*, (SELECT max(r.changed_at) FROM appointment_changes r
                   WHERE r.appointment_id = c.appointment_id AND lower(trim(r.change_type)) = 'reminder_sent'
                     AND CAST(r.changed_at AS DATE) <= c.appointment_date
                     AND (c.status <> 'cancelled' OR c.status_changed_at IS NULL OR r.changed_at <= c.status_changed_at)
                  ) AS reminded
      FROM {_CURRENT} c
      WHERE status IN ('completed', 'no_show', 'cancelled') AND appointment_date IS NOT NULL) v
GROUP BY ALL""")

OVERBOOKING_BACKTEST = _select(f"""
SELECT * FROM (WITH days AS (
  SELECT clinic_id, appointment_date AS d, count(*) AS booked, count(*) FILTER (WHERE status <> 'completed') AS dropouts
  FROM {_CURRENT}
  WHERE clinic_id IS NOT NULL AND appointment_date < {AS_OF} AND created_at < appointment_date - INTERVAL 1 DAY
    AND (status IN ('completed', 'no_show')
         OR status = 'cancelled' AND status_changed_at >= appointment_date - INTERVAL 1 DAY)
  GROUP BY ALL),
ruled AS (
  SELECT a.clinic_id, a.d, a.booked, a.dropouts,
         coalesce(a.booked * CAST(sum(b.dropouts) AS BIGINT) // CAST(sum(b.booked) AS BIGINT), 0) AS extra
  FROM days a LEFT JOIN days b ON a.clinic_id = b.clinic_id AND b.d BETWEEN a.d - 29 AND a.d - 2
  GROUP BY a.clinic_id, a.d, a.booked, a.dropouts)
SELECT *, least(extra, dropouts), dropouts - least(extra, dropouts), extra - least(extra, dropouts) FROM ruled)""")

BY_QUERY = {
    "patient_timeline": PATIENT_TIMELINE,
    "visits_outside_home_clinic": VISITS_OUTSIDE_HOME_CLINIC,
    "clinic_capacity_utilization": CLINIC_CAPACITY_UTILIZATION,
    "apply_appointment_changes": APPLY_APPOINTMENT_CHANGES,
    "reminder_timing_effect": REMINDER_TIMING_EFFECT,
    "overbooking_backtest": OVERBOOKING_BACKTEST,
    "stg_patients": STG_PATIENTS,
    "stg_appointments": STG_APPOINTMENTS,
    "stg_sleep_studies": STG_SLEEP_STUDIES,
    "stg_clinician_notes": STG_CLINICIAN_NOTES,
    "stg_billing": STG_BILLING,
    "dim_clinics": DIM_CLINICS,
    "dim_clinicians": DIM_CLINICIANS,
    "dim_patients": DIM_PATIENTS,
    "fct_appointments": FCT_APPOINTMENTS,
    "fct_sleep_studies": FCT_SLEEP_STUDIES,
    "next_appointment_lead": NEXT_APPOINTMENT_LEAD,
    "monthly_appointment_counts": MONTHLY_APPOINTMENT_COUNTS,
    "monthly_study_counts": MONTHLY_STUDY_COUNTS,
    "monthly_billing_totals": MONTHLY_BILLING_TOTALS,
    "mart_clinic_monthly_metrics": MART_CLINIC_MONTHLY_METRICS,
    "care_gaps": CARE_GAPS,
    "distinct_patients_monthly": DISTINCT_PATIENTS_MONTHLY,
    "clinician_monthly_workload": CLINICIAN_MONTHLY_WORKLOAD,
    "billing_month_mismatch": BILLING_MONTH_MISMATCH,
    "no_show_rate_by_lead_time": NO_SHOW_RATE_BY_LEAD_TIME,
    "stale_scheduled_appointments": STALE_SCHEDULED_APPOINTMENTS,
    "high_water_mark": HIGH_WATER_MARK,
    "load_summary": LOAD_SUMMARY,
    "care_episodes": CARE_EPISODES,
    "cohort_retention": COHORT_RETENTION,
    "source_drift_report": SOURCE_DRIFT_REPORT,
    "therapy_outcome": THERAPY_OUTCOME,
    "therapy_persistence": THERAPY_PERSISTENCE,
    "study_to_therapy_days": STUDY_TO_THERAPY_DAYS,
    "care_pathway_funnel": CARE_PATHWAY_FUNNEL,
    "clinician_revenue": CLINICIAN_REVENUE,
    "insurer_collection_rates": INSURER_COLLECTION_RATES,
    "billing_reconciliation": BILLING_RECONCILIATION,
    "severity_mix_by_clinic": SEVERITY_MIX_BY_CLINIC,
    "report_turnaround_by_clinic": REPORT_TURNAROUND_BY_CLINIC,
    "province_monthly_rollup": PROVINCE_MONTHLY_ROLLUP,
    "top_clinics_by_collected": TOP_CLINICS_BY_COLLECTED,
    "latest_patients": LATEST_PATIENTS,
    "patient_history_scd2": PATIENT_HISTORY_SCD2,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "ingestion_failure_report": INGESTION_FAILURE_REPORT,
    "masked_dim_patients": MASKED_DIM_PATIENTS,
    "parse_temporal": PARSE_TEMPORAL,
    "nan_to_null": NAN_TO_NULL,
    "filter_incremental": FILTER_INCREMENTAL,
    "check_no_future_appointments": CHECK_NO_FUTURE_APPOINTMENTS,
    "check_rates_in_range": CHECK_RATES_IN_RANGE,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationships": CHECK_RELATIONSHIPS,
    "conform_to_schema": CONFORM_TO_SCHEMA,
    "monthly_kpi_trend": MONTHLY_KPI_TREND,
    "late_arrivals": LATE_ARRIVALS,
    "billing_lag_by_clinic": BILLING_LAG_BY_CLINIC,
    "clinician_follow_up_compliance": CLINICIAN_FOLLOW_UP_COMPLIANCE,
    "pending_study_reports": PENDING_STUDY_REPORTS,
    "scan_table": SCAN_TABLE,
    "drop_optional_columns": DROP_OPTIONAL_COLUMNS,
    "stamp_load_time": STAMP_LOAD_TIME,
    "materialize_model": MATERIALIZE_MODEL,
    "order_mart": ORDER_MART,
    "dimension_key_lookup": DIMENSION_KEY_LOOKUP,
    "inner_join_clinics": INNER_JOIN_CLINICS,
    "spine_left_join": SPINE_LEFT_JOIN,
    "clinic_month_spine": CLINIC_MONTH_SPINE,
    "guarded_kpi_rates": GUARDED_KPI_RATES,
    "follow_up_within_30d": FOLLOW_UP_WITHIN_30D,
    "surrogate_key": SURROGATE_KEY,
    "normalize_text": NORMALIZE_TEXT,
    "default_nulls": DEFAULT_NULLS,
    "full_name": FULL_NAME,
    "hash_email": HASH_EMAIL,
    "hash_phone": HASH_PHONE,
    "age_in_years": AGE_IN_YEARS,
    "days_between": DAYS_BETWEEN,
    "month_start": MONTH_START,
    "month_label": MONTH_LABEL,
    "status_flags": STATUS_FLAGS,
    "severity_category": SEVERITY_CATEGORY,
    "active_flag": ACTIVE_FLAG,
    "build_timestamp": BUILD_TIMESTAMP,
    "mask_string": MASK_STRING,
    "mask_date": MASK_DATE,
}
