"""Reference SQL for DuckDB, written independently of the DataFrame code, used to test it.

Each constant states what one query returns, over views named after the
source tables.  They are formulated differently from the Spark plans on
purpose: episodes by a recursive query, the latest follow-up by a join back to
the maximum date, exclusions by ``NOT EXISTS``.  Parameters appear as
``@NAME@`` and are filled in by ``render``.
"""

from __future__ import annotations

import datetime as dt
import re

from carequal.functions.codesets import BIPOLAR, DEPRESSION, PALLIATIVE, PERSONALITY
from carequal.spec import DEFAULT_AS_OF, SCORECARD_CLINICS, measure_periods, spec_for

# Score text read as an integer: two-character prefix, trimmed, digits only.
_SCORE = ("(CASE WHEN regexp_matches(trim(substr(@COL@, 1, 2)), '^[+-]?[0-9]+$') "
          "THEN TRY_CAST(trim(substr(@COL@, 1, 2)) AS INTEGER) END)")

# Text date in one of the accepted forms, else NULL.
_DATE = ("(CASE WHEN regexp_matches(trim(@COL@), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
         "THEN CAST(try_strptime(trim(@COL@), '%Y-%m-%d') AS DATE) "
         "WHEN regexp_matches(trim(@COL@), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
         "THEN CAST(try_strptime(trim(@COL@), '%m/%d/%Y') AS DATE) "
         "WHEN regexp_matches(trim(@COL@), '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') "
         "THEN CAST(try_strptime(trim(@COL@), '%m-%d-%Y') AS DATE) END)")

_RATE = "CAST(((200 * (@N@) + (@D@)) // (2 * (@D@))) * 0.01 AS DECIMAL(5,2))"


def score_of(column: str) -> str:
    return _SCORE.replace("@COL@", column)


def date_of(column: str) -> str:
    return _DATE.replace("@COL@", column)


def rate_of(n: str, d: str) -> str:
    return _RATE.replace("@N@", n).replace("@D@", d)


def _codes(codes) -> str:
    return ", ".join(f"'{c}'" for c in codes)


PHQ_FILTER = "h.catId = 257803 AND h.itemId = 12325 AND h.detailId = 15"

PHQ_SCORE_ANSWERS = f"""
SELECT h.encounterId AS encounter_id, e.patientID AS patient_id, e.date AS visit_date, h.value,
       substr(h.value, 1, 2) AS prefix, {score_of('h.value')} AS parsed_score,
       (h.value IS NULL OR rtrim(h.value) = '') AS is_blank
FROM structhpi h JOIN enc e ON e.encounterID = h.encounterId
WHERE {PHQ_FILTER}
"""

QUALIFYING_PHQ_EVENTS = f"""
SELECT DISTINCT upper(rtrim(p.ControlNo)) AS account_no, e.date AS event_date
FROM enc e JOIN patients p ON p.pid = e.patientID
WHERE e.date IS NOT NULL AND p.ControlNo IS NOT NULL
  AND EXISTS (SELECT 1 FROM structhpi h WHERE h.encounterId = e.encounterID AND {PHQ_FILTER}
              AND h.value IS NOT NULL AND rtrim(h.value) <> '' AND {score_of('h.value')} > 9)
  AND EXISTS (SELECT 1 FROM diagnosis d JOIN itemdetail i ON i.itemID = d.ItemId AND i.propID = 13
              WHERE d.EncounterId = e.encounterID AND upper(rtrim(i.value)) IN ({_codes(DEPRESSION)}))
"""

FIRST_QUALIFYING_EVENT = f"""
SELECT account_no, min(event_date) AS first_event_date, count(DISTINCT event_date) AS events
FROM ({QUALIFYING_PHQ_EVENTS}) q GROUP BY account_no
"""

INDEX_EPISODES = f"""
WITH RECURSIVE ev AS ({QUALIFYING_PHQ_EVENTS}),
chain(account_no, episode_no, index_date) AS (
  SELECT account_no, 1, min(event_date) FROM ev GROUP BY account_no
  UNION ALL
  SELECT c.account_no, c.episode_no + 1, min(e.event_date)
  FROM chain c JOIN ev e ON e.account_no = c.account_no
   AND e.event_date > CAST(c.index_date + INTERVAL 14 MONTH AS DATE)
  GROUP BY c.account_no, c.episode_no
)
SELECT account_no, CAST(episode_no AS INTEGER) AS episode_no, index_date FROM chain
"""

EPISODE_RECURRENCE_SUMMARY = f"""
WITH per AS (SELECT account_no, count(*) AS n, min(index_date) AS f, max(index_date) AS l
             FROM ({INDEX_EPISODES}) x GROUP BY account_no)
SELECT CAST(n AS INTEGER) AS episodes, count(*) AS accounts, min(f) AS first_start, max(l) AS last_start
FROM per GROUP BY n
"""

EPISODES_IN_WINDOW = f"""
SELECT p.pid AS patient_id, x.account_no, x.index_date
FROM ({INDEX_EPISODES}) x JOIN patients p ON upper(rtrim(p.ControlNo)) = x.account_no
WHERE x.index_date BETWEEN DATE '@INDEX_START@' AND DATE '@INDEX_END@'
"""

DAILY_PHQ_SCORES = f"""
SELECT e.patientID AS patient_id, e.date AS visit_date, min(substr(h.value, 1, 2)) AS min_prefix,
       coalesce(bool_or(h.value IS NOT NULL AND rtrim(h.value) <> ''), false) AS has_nonblank
FROM structhpi h JOIN enc e ON e.encounterID = h.encounterId
WHERE {PHQ_FILTER} AND e.patientID IS NOT NULL AND e.date IS NOT NULL
  AND e.patientID IN (SELECT uid FROM users)
GROUP BY e.patientID, e.date
"""

_BAND = ("d.visit_date BETWEEN CAST(w.index_date + INTERVAL @MONTHS@ MONTH AS DATE) - 60 "
         "AND CAST(w.index_date + INTERVAL @MONTHS@ MONTH AS DATE) + 60")

FOLLOWUP_BAND_MATCHES = f"""
WITH win AS ({EPISODES_IN_WINDOW}), daily AS ({DAILY_PHQ_SCORES})
SELECT w.patient_id, w.index_date,
       CAST(CAST(w.index_date + INTERVAL @MONTHS@ MONTH AS DATE) - 60 AS DATE) AS band_start,
       CAST(CAST(w.index_date + INTERVAL @MONTHS@ MONTH AS DATE) + 60 AS DATE) AS band_end,
       d.visit_date, d.min_prefix
FROM win w LEFT JOIN daily d ON d.patient_id = w.patient_id AND d.has_nonblank AND {_BAND}
"""

LATEST_FOLLOWUP = f"""
WITH win AS ({EPISODES_IN_WINDOW}), daily AS ({DAILY_PHQ_SCORES}),
m AS (SELECT w.patient_id, w.index_date, d.visit_date, d.min_prefix
      FROM win w JOIN daily d ON d.patient_id = w.patient_id AND d.has_nonblank AND {_BAND}),
last AS (SELECT patient_id, index_date, max(visit_date) AS fd FROM m GROUP BY patient_id, index_date)
SELECT w.patient_id, w.account_no, w.index_date, l.fd AS follow_up_date,
       coalesce(m.min_prefix, '') AS latest_score,
       coalesce(coalesce(m.min_prefix, '') <> '' AND {score_of('m.min_prefix')} < 5, false) AS remission
FROM win w
LEFT JOIN last l ON l.patient_id = w.patient_id AND l.index_date = w.index_date
LEFT JOIN m ON m.patient_id = l.patient_id AND m.index_date = l.index_date AND m.visit_date = l.fd
"""

LATEST_NUMERIC_FOLLOWUP = f"""
WITH win AS ({EPISODES_IN_WINDOW}),
daily AS (SELECT e.patientID AS patient_id, e.date AS visit_date, min({score_of('h.value')}) AS s
          FROM structhpi h JOIN enc e ON e.encounterID = h.encounterId
          WHERE {PHQ_FILTER} AND e.patientID IS NOT NULL AND e.date IS NOT NULL
            AND {score_of('h.value')} IS NOT NULL
          GROUP BY e.patientID, e.date),
m AS (SELECT w.patient_id, w.index_date, d.visit_date, d.s
      FROM win w JOIN daily d ON d.patient_id = w.patient_id AND {_BAND}),
last AS (SELECT patient_id, index_date, max(visit_date) AS fd FROM m GROUP BY patient_id, index_date)
SELECT w.patient_id, w.account_no, w.index_date, l.fd AS follow_up_date,
       coalesce(CAST(m.s AS VARCHAR), '') AS latest_score, coalesce(m.s < 5, false) AS remission
FROM win w
LEFT JOIN last l ON l.patient_id = w.patient_id AND l.index_date = w.index_date
LEFT JOIN m ON m.patient_id = l.patient_id AND m.index_date = l.index_date AND m.visit_date = l.fd
"""

PROVIDER_CLINIC_ATTRIBUTION = """
SELECT p.pid, p.doctorId AS provider_id, doc.ulname || ', ' || doc.ufname AS provider,
       doc.primaryservicelocation AS clinic_id, f.Name AS clinic
FROM patients p
LEFT JOIN users doc ON doc.uid = p.doctorId
LEFT JOIN edi_facilities f ON f.Id = doc.primaryservicelocation
"""

_ELIGIBLE_NAME = ("(@N@ IS NOT NULL AND NOT (lower(@N@) LIKE '%urgent%' OR lower(@N@) LIKE '%express%' "
                  "OR lower(@N@) LIKE '%dexascan%' OR lower(@N@) LIKE '%echo%'))")


def eligible_name(column: str) -> str:
    return _ELIGIBLE_NAME.replace("@N@", column)


def _live_problem(code_list: str) -> str:
    return f"""SELECT 1 FROM problemlist pl JOIN itemdetail i ON i.itemID = pl.asmtId AND i.propID = 13
              WHERE pl.patientId = w.patient_id AND pl.deleteFlag = 0
                AND upper(rtrim(i.value)) IN ({code_list})
                AND (rtrim(pl.AddedDate) = '' OR {date_of('pl.AddedDate')} <= DATE '@INDEX_END@')"""


RULE_PREDICATES = {
    "active": "coalesce(u.delFlag = 0 AND u.UserType = 3 AND u.status = 0, false)",
    "alive": (f"coalesce(p.deceased = 0 OR (p.deceased = 1 AND {date_of('p.deceasedDate')} > DATE '@INDEX_END@'), "
              "false)"),
    "in_age_band": ("coalesce(u.ptDob BETWEEN CAST(DATE '@INDEX_START@' - INTERVAL 216 MONTH AS DATE) "
                    "AND CAST(DATE '@INDEX_START@' - INTERVAL 60 MONTH AS DATE), false)"),
    "clinic_eligible": eligible_name("pa.clinic"),
    "no_bipolar": f"NOT EXISTS ({_live_problem(_codes(BIPOLAR))})",
    "no_personality": f"NOT EXISTS ({_live_problem(_codes(PERSONALITY))})",
    "no_hospice": """NOT EXISTS (SELECT 1 FROM pt_adv_directives a WHERE a.ptid = w.patient_id
              AND upper(rtrim(a.CODE)) = 'HOSPICE' AND a.delflag = 0 AND a.MDate <= DATE '@INDEX_END@')""",
    "no_palliative": f"""NOT EXISTS (SELECT 1 FROM edi_invoice v
              JOIN edi_inv_diagnosis vd ON vd.InvoiceId = v.Id
              JOIN itemdetail i ON i.itemID = vd.itemID AND i.propID = 13
              WHERE v.PatientId = w.patient_id AND v.ServiceDt BETWEEN DATE '@INDEX_START@' AND DATE '@INDEX_END@'
                AND upper(rtrim(i.value)) IN ({_codes(PALLIATIVE)}))""",
}

EXCLUSION_REASONS = f"""
WITH win AS ({EPISODES_IN_WINDOW}), pa AS ({PROVIDER_CLINIC_ATTRIBUTION}),
flags AS (
  SELECT w.patient_id, w.account_no, w.index_date,
         {', '.join(f'{sql} AS {name}' for name, sql in RULE_PREDICATES.items())}
  FROM win w JOIN patients p ON p.pid = w.patient_id
  LEFT JOIN users u ON u.uid = w.patient_id
  LEFT JOIN pa ON pa.pid = w.patient_id
)
SELECT *, ({' AND '.join(RULE_PREDICATES)}) AS in_denominator FROM flags
"""

PATIENT_DETAIL = f"""
WITH win AS ({EPISODES_IN_WINDOW}), pa AS ({PROVIDER_CLINIC_ATTRIBUTION}),
fu AS (@FOLLOWUP@)
SELECT w.patient_id, pa.clinic, pa.provider, p.ControlNo AS account_no, u.ulname AS last_name,
       u.ufname AS first_name, strftime(w.index_date, '%m/%d/%Y') AS initial_phq,
       strftime(fu.follow_up_date, '%m/%d/%Y') AS follow_up_date, fu.latest_score AS latest_phq_score,
       fu.remission
FROM win w JOIN patients p ON p.pid = w.patient_id
JOIN users u ON u.uid = w.patient_id
JOIN pa ON pa.pid = w.patient_id
JOIN fu ON fu.patient_id = w.patient_id AND fu.index_date = w.index_date
WHERE {' AND '.join(RULE_PREDICATES.values())}
"""

CLINIC_COUNTS = """
SELECT upper(rtrim(clinic)) AS k, count(*) FILTER (WHERE remission) AS n, count(*) AS d
FROM (@DETAIL@) det GROUP BY 1
"""

SCORECARD = f"""
WITH c AS ({CLINIC_COUNTS}),
o AS (SELECT sum(n) AS n, sum(d) AS d FROM c HAVING sum(d) > 0)
SELECT DATE '@INDEX_START@' AS index_start, DATE '@INDEX_END@' AS index_end,
       DATE '@REPORT_START@' AS report_start, DATE '@REPORT_END@' AS report_end,
       '@DATE_SPAN@' AS date_span, {rate_of('o.n', 'o.d')} AS org_score,
       {', '.join(f"(SELECT {rate_of('n', 'd')} FROM c WHERE k = '{key}') AS {col}" for col, key in SCORECARD_CLINICS)}
FROM o
"""

CLINIC_REMISSION_RATES = f"""
WITH c AS ({CLINIC_COUNTS}), o AS (SELECT sum(n) AS n, sum(d) AS d FROM c)
SELECT c.k AS clinic, c.n AS numerator, c.d AS denominator, {rate_of('c.n', 'c.d')} AS rate,
       {rate_of('o.n', 'o.d')} AS org_score,
       DATE '@INDEX_START@' AS index_start, DATE '@INDEX_END@' AS index_end,
       DATE '@REPORT_START@' AS report_start, DATE '@REPORT_END@' AS report_end, '@DATE_SPAN@' AS date_span
FROM c, o
"""

ORG_REMISSION_RATE = f"""
WITH c AS ({CLINIC_COUNTS})
SELECT sum(n) AS numerator, sum(d) AS denominator, {rate_of('sum(n)', 'sum(d)')} AS org_score,
       DATE '@REPORT_START@' AS report_start, DATE '@REPORT_END@' AS report_end
FROM c HAVING sum(d) > 0
"""

ACTIVE_PATIENT_USERS = """
SELECT uid, ulname AS last_name, ufname AS first_name, ptDob AS dob
FROM users WHERE delFlag = 0 AND UserType = 3 AND status = 0
"""

ALIVE_AT_PERIOD_END = f"""
SELECT pid, deceased, {date_of('deceasedDate')} AS deceased_date,
       coalesce(deceased = 0 OR (deceased = 1 AND {date_of('deceasedDate')} > DATE '@INDEX_END@'), false) AS alive
FROM patients
"""

AGE_BAND_PATIENTS = """
SELECT uid, ptDob,
       CAST(date_part('year', DATE '@INDEX_START@') - date_part('year', ptDob)
            - CASE WHEN strftime(DATE '@INDEX_START@', '%m%d') < strftime(ptDob, '%m%d') THEN 1 ELSE 0 END
            AS INTEGER) AS age_years
FROM users
WHERE ptDob BETWEEN CAST(DATE '@INDEX_START@' - INTERVAL 216 MONTH AS DATE)
                AND CAST(DATE '@INDEX_START@' - INTERVAL 60 MONTH AS DATE)
"""

FACILITY_NAME_FILTER = f"""
SELECT Id, Name, upper(rtrim(Name)) AS clinic_key, {eligible_name('Name')} AS eligible FROM edi_facilities
"""

DIAGNOSIS_CODE_LOOKUP = f"""
SELECT itemID, upper(rtrim(value)) AS code,
       CASE WHEN upper(rtrim(value)) IN ({_codes(DEPRESSION)}) THEN 'depression'
            WHEN upper(rtrim(value)) IN ({_codes(BIPOLAR)}) THEN 'bipolar'
            WHEN upper(rtrim(value)) IN ({_codes(PERSONALITY)}) THEN 'personality'
            WHEN upper(rtrim(value)) IN ({_codes(PALLIATIVE)}) THEN 'palliative' END AS code_set
FROM itemdetail WHERE propID = 13
"""

HOSPICE_EXCLUSIONS = """
SELECT DISTINCT ptid AS patient_id FROM pt_adv_directives
WHERE upper(rtrim(CODE)) = 'HOSPICE' AND delflag = 0 AND MDate <= DATE '@INDEX_END@'
"""

PALLIATIVE_EXCLUSIONS = f"""
SELECT DISTINCT v.PatientId AS patient_id FROM edi_invoice v
WHERE v.PatientId IS NOT NULL AND v.ServiceDt BETWEEN DATE '@INDEX_START@' AND DATE '@INDEX_END@'
  AND EXISTS (SELECT 1 FROM edi_inv_diagnosis vd JOIN itemdetail i ON i.itemID = vd.itemID AND i.propID = 13
              WHERE vd.InvoiceId = v.Id AND upper(rtrim(i.value)) IN ({_codes(PALLIATIVE)}))
"""

PROBLEM_ONSET_DATES = f"""
SELECT pl.patientId, pl.asmtId, pl.encounterId, pl.AddedDate, {date_of('pl.AddedDate')} AS added_date,
       CASE WHEN pl.AddedDate IS NULL OR rtrim(pl.AddedDate) = ''
            THEN CASE WHEN pl.encounterId <> 0 THEN e.date ELSE pl.logdate END
            ELSE {date_of('pl.AddedDate')} END AS onset_date,
       pl.deleteFlag
FROM problemlist pl LEFT JOIN enc e ON e.encounterID = pl.encounterId AND pl.encounterId <> 0
"""

_PROBLEM_EXCLUSIONS = f"""
WITH o AS ({PROBLEM_ONSET_DATES})
SELECT o.patientId AS patient_id, min(o.onset_date) AS earliest_onset
FROM o JOIN itemdetail i ON i.itemID = o.asmtId AND i.propID = 13
WHERE o.deleteFlag = 0 AND upper(rtrim(i.value)) IN (@CODES@)
  AND (rtrim(o.AddedDate) = '' OR o.added_date <= DATE '@INDEX_END@')
GROUP BY o.patientId
"""

BIPOLAR_EXCLUSIONS = _PROBLEM_EXCLUSIONS.replace("@CODES@", _codes(BIPOLAR))
PERSONALITY_EXCLUSIONS = _PROBLEM_EXCLUSIONS.replace("@CODES@", _codes(PERSONALITY))

LIVE_PROBLEMS_AS_OF = f"""
SELECT patientId, asmtId, encounterId, AddedDate, logdate FROM problemlist
WHERE deleteFlag = 0 AND (rtrim(AddedDate) = '' OR {date_of('AddedDate')} <= DATE '@CUTOFF@')
"""

PROBLEM_VISIT_LINK = """
SELECT pl.patientId, pl.asmtId, pl.encounterId, e.date AS visit_date, e.encounterID IS NOT NULL AS linked,
       CASE WHEN e.encounterID IS NOT NULL THEN e.patientID = pl.patientId END AS same_patient
FROM problemlist pl LEFT JOIN enc e ON e.encounterID = pl.encounterId AND pl.encounterId <> 0
"""

SHARED_ACCOUNT_NUMBERS = """
SELECT upper(rtrim(ControlNo)) AS account_no, count(*) AS patients, list(pid ORDER BY pid) AS pids
FROM patients WHERE ControlNo IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

DEATH_DATE_PROFILE = f"""
SELECT deceased,
       CASE WHEN deceasedDate IS NULL THEN 'null'
            WHEN trim(deceasedDate) = '' THEN 'blank'
            WHEN {date_of('deceasedDate')} IS NULL THEN 'unparseable'
            WHEN regexp_matches(trim(deceasedDate), '^[0-9]{{4}}-') THEN 'iso'
            WHEN regexp_matches(trim(deceasedDate), '/') THEN 'us_slash'
            ELSE 'us_dash' END AS form,
       count(*) AS patients
FROM patients GROUP BY ALL
"""

PHQ_VALUE_PROFILE = f"""
SELECT value, count(*) AS answers, any_value(parsed_score) AS parsed_score, any_value(is_blank) AS is_blank,
       coalesce(any_value(parsed_score) BETWEEN 0 AND 27, false) AS in_range,
       coalesce(NOT any_value(is_blank) AND any_value(parsed_score) > 9, false) AS elevated
FROM ({PHQ_SCORE_ANSWERS}) a GROUP BY value
"""

CODE_SET_DIAGNOSES = f"""
SELECT l.code_set, CAST(year(e.date) AS INTEGER) AS visit_year, count(*) AS diagnosis_rows,
       count(DISTINCT d.EncounterId) AS visits, count(DISTINCT e.patientID) AS patients
FROM diagnosis d JOIN ({DIAGNOSIS_CODE_LOOKUP}) l ON l.itemID = d.ItemId
JOIN enc e ON e.encounterID = d.EncounterId
WHERE l.code_set IS NOT NULL GROUP BY 1, 2
"""

PHQ_SCREENING_COVERAGE = f"""
WITH pa AS ({PROVIDER_CLINIC_ATTRIBUTION}),
s AS (SELECT DISTINCT h.encounterId FROM structhpi h
      WHERE {PHQ_FILTER} AND h.value IS NOT NULL AND rtrim(h.value) <> '')
SELECT upper(rtrim(pa.clinic)) AS clinic, CAST(date_trunc('month', e.date) AS DATE) AS visit_month,
       count(DISTINCT e.encounterID) AS visits,
       count(DISTINCT e.encounterID) FILTER (WHERE s.encounterId IS NOT NULL) AS screened_visits,
       CAST(count(DISTINCT e.encounterID) FILTER (WHERE s.encounterId IS NOT NULL) AS DOUBLE)
         / count(DISTINCT e.encounterID) AS screening_rate
FROM enc e JOIN pa ON pa.pid = e.patientID LEFT JOIN s ON s.encounterId = e.encounterID
WHERE e.date IS NOT NULL GROUP BY 1, 2
"""

PATIENT_HOME_FACILITY = f"""
WITH pa AS ({PROVIDER_CLINIC_ATTRIBUTION})
SELECT p.pid, u.primaryservicelocation AS home_facility_id, f.Name AS home_facility,
       pa.clinic AS provider_clinic, upper(rtrim(f.Name)) = upper(rtrim(pa.clinic)) AS same_site
FROM patients p JOIN users u ON u.uid = p.pid
LEFT JOIN edi_facilities f ON f.Id = u.primaryservicelocation
JOIN pa ON pa.pid = p.pid
"""

REFERENTIAL_INTEGRITY_REPORT = """
SELECT 'enc_patient_null' AS check_name, count(*) AS bad_rows FROM enc WHERE patientID IS NULL
UNION ALL SELECT 'enc_patient_unknown', count(*) FROM enc e
  WHERE e.patientID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.pid = e.patientID)
UNION ALL SELECT 'enc_date_null', count(*) FROM enc WHERE date IS NULL
UNION ALL SELECT 'enc_date_implausible', count(*) FROM enc
  WHERE date < DATE '1990-01-01' OR date > DATE '@HORIZON@'
UNION ALL SELECT 'answer_visit_unknown', count(*) FROM structhpi h
  WHERE NOT EXISTS (SELECT 1 FROM enc e WHERE e.encounterID = h.encounterId)
UNION ALL SELECT 'diagnosis_visit_unknown', count(*) FROM diagnosis d
  WHERE NOT EXISTS (SELECT 1 FROM enc e WHERE e.encounterID = d.EncounterId)
UNION ALL SELECT 'diagnosis_item_unknown', count(*) FROM diagnosis d
  WHERE d.ItemId IS NULL OR NOT EXISTS (SELECT 1 FROM itemdetail i WHERE i.itemID = d.ItemId)
UNION ALL SELECT 'problem_item_unknown', count(*) FROM problemlist pl
  WHERE NOT EXISTS (SELECT 1 FROM itemdetail i WHERE i.itemID = pl.asmtId)
UNION ALL SELECT 'problem_visit_unknown', count(*) FROM problemlist pl
  WHERE pl.encounterId <> 0 AND NOT EXISTS (SELECT 1 FROM enc e WHERE e.encounterID = pl.encounterId)
UNION ALL SELECT 'patient_user_missing', count(*) FROM patients p
  WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.uid = p.pid)
UNION ALL SELECT 'doctor_unknown', count(*) FROM patients p
  WHERE p.doctorId IS NOT NULL AND p.doctorId <> 0 AND NOT EXISTS (SELECT 1 FROM users u WHERE u.uid = p.doctorId)
UNION ALL SELECT 'user_facility_unknown', count(*) FROM users u
  WHERE u.primaryservicelocation IS NOT NULL AND u.primaryservicelocation <> 0
    AND NOT EXISTS (SELECT 1 FROM edi_facilities f WHERE f.Id = u.primaryservicelocation)
UNION ALL SELECT 'claim_patient_unknown', count(*) FROM edi_invoice v
  WHERE v.PatientId IS NULL OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.pid = v.PatientId)
UNION ALL SELECT 'claim_dx_invoice_unknown', count(*) FROM edi_inv_diagnosis vd
  WHERE NOT EXISTS (SELECT 1 FROM edi_invoice v WHERE v.Id = vd.InvoiceId)
UNION ALL SELECT 'claim_dx_item_unknown', count(*) FROM edi_inv_diagnosis vd
  WHERE vd.itemID IS NULL OR NOT EXISTS (SELECT 1 FROM itemdetail i WHERE i.itemID = vd.itemID)
UNION ALL SELECT 'directive_patient_unknown', count(*) FROM pt_adv_directives a
  WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.pid = a.ptid)
"""

FOLLOWUP_COMPLETION_RATES = f"""
WITH det AS (@DETAIL@),
c AS (SELECT upper(rtrim(clinic)) AS clinic, count(*) AS denominator,
             count(*) FILTER (WHERE follow_up_date IS NOT NULL) AS with_followup FROM det GROUP BY 1),
a AS (SELECT 'ALL' AS clinic, sum(denominator) AS denominator, sum(with_followup) AS with_followup
      FROM c HAVING sum(denominator) > 0)
SELECT clinic, denominator, with_followup, {rate_of('with_followup', 'denominator')} AS completion_rate
FROM (SELECT * FROM c UNION ALL SELECT * FROM a) x
"""


INDEX_DAY_SCORES = f"""
SELECT upper(rtrim(p.ControlNo)) AS account_no, e.date AS event_date, max({score_of('h.value')}) AS index_score
FROM enc e JOIN patients p ON p.pid = e.patientID
JOIN structhpi h ON h.encounterId = e.encounterID AND {PHQ_FILTER}
WHERE e.date IS NOT NULL AND p.ControlNo IS NOT NULL
  AND h.value IS NOT NULL AND rtrim(h.value) <> '' AND {score_of('h.value')} > 9
  AND EXISTS (SELECT 1 FROM diagnosis d JOIN itemdetail i ON i.itemID = d.ItemId AND i.propID = 13
              WHERE d.EncounterId = e.encounterID AND upper(rtrim(i.value)) IN ({_codes(DEPRESSION)}))
GROUP BY 1, 2
"""

REMISSION_BY_INITIAL_SEVERITY = f"""
WITH det AS (@DETAIL@), s AS ({INDEX_DAY_SCORES}),
b AS (SELECT det.remission,
             CASE WHEN s.index_score >= 20 THEN '20+' WHEN s.index_score >= 15 THEN '15-19'
                  WHEN s.index_score >= 10 THEN '10-14' ELSE 'below 10' END AS severity_band
      FROM det JOIN s ON s.account_no = upper(rtrim(det.account_no))
       AND s.event_date = CAST(strptime(det.initial_phq, '%m/%d/%Y') AS DATE))
SELECT severity_band, count(*) AS denominator, count(*) FILTER (WHERE remission) AS numerator,
       {rate_of('count(*) FILTER (WHERE remission)', 'count(*)')} AS rate,
       DATE '@REPORT_START@' AS report_start, DATE '@REPORT_END@' AS report_end
FROM b GROUP BY severity_band
"""

CLINIC_EPISODE_INCIDENCE = f"""
WITH ep AS ({INDEX_EPISODES}),
starts AS (SELECT DISTINCT p.pid, CAST(date_trunc('month', ep.index_date) AS DATE) AS month
           FROM ep JOIN patients p ON upper(rtrim(p.ControlNo)) = ep.account_no),
seen AS (SELECT DISTINCT patientID AS pid, CAST(date_trunc('month', date) AS DATE) AS month
         FROM enc WHERE date IS NOT NULL),
pa AS ({PROVIDER_CLINIC_ATTRIBUTION}),
pop AS (SELECT s.pid, s.month, upper(rtrim(pa.clinic)) AS clinic
        FROM seen s JOIN users u ON u.uid = s.pid JOIN pa ON pa.pid = s.pid
        WHERE u.delFlag = 0 AND u.UserType = 3 AND u.status = 0
          AND u.ptDob BETWEEN CAST(s.month - INTERVAL 216 MONTH AS DATE) AND CAST(s.month - INTERVAL 60 MONTH AS DATE))
SELECT pop.clinic, pop.month, count(*) AS active_patients, count(st.pid) AS new_episodes,
       CAST(((200000 * count(st.pid) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(9,2)) AS per_1000
FROM pop LEFT JOIN starts st ON st.pid = pop.pid AND st.month = pop.month
GROUP BY pop.clinic, pop.month
"""

ACCOUNT_DAY_SCORES = f"""
SELECT upper(rtrim(p.ControlNo)) AS account_no, a.visit_date, max(a.parsed_score) AS baseline
FROM ({PHQ_SCORE_ANSWERS}) a JOIN patients p ON p.pid = a.patient_id WHERE NOT a.is_blank GROUP BY 1, 2
"""

_BASELINE_BAND = "CASE WHEN s.baseline >= 20 THEN '20+' WHEN s.baseline >= 15 THEN '15-19' ELSE '10-14' END"

_DETAIL_WITH_BASELINE = f"""
WITH det AS (@DETAIL@), s AS ({ACCOUNT_DAY_SCORES}),
r AS (SELECT upper(rtrim(det.clinic)) AS clinic, CAST(det.remission AS INTEGER) AS remitted, {_BASELINE_BAND} AS band,
             coalesce(2 * {score_of('det.latest_phq_score')} <= s.baseline, false) AS responded
      FROM det LEFT JOIN s ON s.account_no = upper(rtrim(det.account_no))
       AND s.visit_date = CAST(strptime(det.initial_phq, '%m/%d/%Y') AS DATE))
"""

DEPRESSION_RESPONSE_RATES = f"""
{_DETAIL_WITH_BASELINE},
c AS (SELECT coalesce(clinic, 'ALL') AS clinic, count(*) AS denominator,
             count(*) FILTER (WHERE responded) AS responders, sum(remitted) AS remitters
      FROM r GROUP BY GROUPING SETS ((clinic), ()) HAVING count(*) > 0)
SELECT *, {rate_of('responders', 'denominator')} AS response_rate FROM c
"""

SEVERITY_ADJUSTED_CLINIC_RATES = f"""
{_DETAIL_WITH_BASELINE},
e AS (SELECT *, avg(remitted) OVER (PARTITION BY band) AS share, avg(remitted) OVER () AS overall FROM r),
c AS (SELECT clinic, count(*) AS patients, sum(remitted) AS observed, sum(share) AS expected, max(overall) AS overall
      FROM e GROUP BY clinic)
SELECT clinic, patients, observed, expected, observed / nullif(expected, 0) AS ratio,
       observed / nullif(expected, 0) * overall AS adjusted_rate
FROM c
"""

TIME_TO_REMISSION_CURVE = f"""
WITH s AS ({ACCOUNT_DAY_SCORES}), daily AS ({DAILY_PHQ_SCORES}),
pairs AS (SELECT DISTINCT p.pid, x.account_no, x.index_date
          FROM ({INDEX_EPISODES}) x JOIN patients p ON upper(rtrim(p.ControlNo)) = x.account_no),
times AS (SELECT q.pid, q.account_no, q.index_date, max(d.visit_date - q.index_date) AS last,
                 min(d.visit_date - q.index_date) FILTER (WHERE {score_of('d.min_prefix')} < 5) AS hit
          FROM pairs q JOIN daily d ON d.patient_id = q.pid AND d.has_nonblank AND d.visit_date > q.index_date
           AND d.visit_date <= CAST(q.index_date + INTERVAL 14 MONTH AS DATE)
          GROUP BY ALL),
b AS (SELECT {_BASELINE_BAND} AS severity, coalesce(hit, last) AS day, hit IS NOT NULL AS remitted
      FROM times JOIN s ON s.account_no = times.account_no AND s.visit_date = times.index_date),
g AS (SELECT * FROM b UNION ALL SELECT 'ALL', day, remitted FROM b),
c AS (SELECT k.severity, k.day, count(*) AS at_risk, count(*) FILTER (WHERE g.remitted AND g.day = k.day) AS remissions
      FROM (SELECT DISTINCT severity, day FROM g WHERE remitted) k
      JOIN g ON g.severity = k.severity AND g.day >= k.day GROUP BY 1, 2)
SELECT c.severity, c.day, c.at_risk, c.remissions, product(1 - o.remissions / o.at_risk) AS not_remitted
FROM c JOIN c o ON o.severity = c.severity AND o.day <= c.day GROUP BY ALL
"""

STAGED_EPISODES = f"""
SELECT DISTINCT p.pid AS patient_id, x.account_no, x.episode_no, x.index_date,
       x.index_date BETWEEN DATE '@START_6M@' AND DATE '@END_6M@' AS in_window_6m,
       x.index_date BETWEEN DATE '@START_12M@' AND DATE '@END_12M@' AS in_window_12m
FROM ({INDEX_EPISODES}) x JOIN patients p ON upper(rtrim(p.ControlNo)) = x.account_no
"""

_DEPRESSION_VISITS = f"""
SELECT d.EncounterId FROM diagnosis d JOIN ({DIAGNOSIS_CODE_LOOKUP}) l ON l.itemID = d.ItemId
WHERE l.code_set = 'depression' AND d.EncounterId IS NOT NULL
"""

DIAGNOSED_PATIENT_MONITORING = f"""
WITH pa AS (SELECT DISTINCT pid, upper(rtrim(clinic)) AS clinic FROM ({PROVIDER_CLINIC_ATTRIBUTION}) x),
v AS (SELECT encounterID, patientID, make_date(year(date), (month(date) - 1) // 4 * 4 + 1, 1) AS period_start
      FROM enc WHERE date IS NOT NULL),
seen AS (SELECT DISTINCT patientID, period_start FROM v WHERE encounterID IN ({_DEPRESSION_VISITS})),
scored AS (SELECT DISTINCT patientID, period_start FROM v
           WHERE encounterID IN (SELECT encounter_id FROM ({PHQ_SCORE_ANSWERS}) a WHERE NOT is_blank))
SELECT pa.clinic, seen.period_start, count(*) AS patients, count(scored.patientID) AS monitored,
       count(scored.patientID) / count(*) AS monitoring_rate
FROM seen JOIN pa ON pa.pid = seen.patientID
LEFT JOIN scored ON scored.patientID = seen.patientID AND scored.period_start = seen.period_start
GROUP BY 1, 2
"""

UNDIAGNOSED_ELEVATED_SCORES = f"""
WITH dx AS ({_DEPRESSION_VISITS}),
v AS (SELECT DISTINCT * FROM enc WHERE date IS NOT NULL AND patientID IN (SELECT pid FROM patients)),
top AS (SELECT encounter_id, max(parsed_score) AS top_score FROM ({PHQ_SCORE_ANSWERS}) a
        GROUP BY 1 HAVING max(parsed_score) > 9),
days AS (SELECT DISTINCT patientID, date FROM v WHERE encounterID IN (SELECT * FROM dx)),
codes AS (SELECT d.EncounterId, list_sort(list(DISTINCT l.code)) AS codes
          FROM diagnosis d JOIN ({DIAGNOSIS_CODE_LOOKUP}) l ON l.itemID = d.ItemId
          WHERE l.code LIKE 'F32%' OR l.code LIKE 'F33%' GROUP BY 1)
SELECT v.encounterID AS encounter_id, v.patientID AS patient_id, v.date AS visit_date, top.top_score,
       coalesce(max(days.date) = v.date, false) AS same_day_diagnosis, max(days.date) AS last_diagnosis_date,
       coalesce(any_value(codes.codes), []) AS unlisted_codes
FROM v JOIN top ON top.encounter_id = v.encounterID
LEFT JOIN days ON days.patientID = v.patientID AND days.date <= v.date
LEFT JOIN codes ON codes.EncounterId = v.encounterID
WHERE v.encounterID NOT IN (SELECT * FROM dx)
GROUP BY v.encounterID, v.patientID, v.date, top.top_score
"""

PATIENT_EVENT_TIMELINE = f"""
WITH l AS ({DIAGNOSIS_CODE_LOOKUP}),
ev AS (
  SELECT patientID AS patient_id, date AS event_date, 'visit' AS event_type, encounterID AS source_id, NULL AS detail
  FROM enc
  UNION SELECT patient_id, visit_date, 'score', encounter_id, value FROM ({PHQ_SCORE_ANSWERS}) a WHERE NOT is_blank
  UNION SELECT e.patientID, e.date, 'diagnosis', e.encounterID, l.code
  FROM diagnosis d JOIN enc e ON e.encounterID = d.EncounterId LEFT JOIN l ON l.itemID = d.ItemId
  UNION SELECT o.patientId, o.onset_date, 'problem', o.asmtId, l.code
  FROM ({PROBLEM_ONSET_DATES}) o LEFT JOIN l ON l.itemID = o.asmtId WHERE o.deleteFlag = 0
  UNION SELECT ptid, MDate, 'directive', NULL, CODE FROM pt_adv_directives WHERE delflag = 0
  UNION SELECT PatientId, ServiceDt, 'claim', Id, NULL FROM edi_invoice
  UNION SELECT v.PatientId, v.ServiceDt, 'claim_diagnosis', v.Id, l.code
  FROM edi_inv_diagnosis c JOIN edi_invoice v ON v.Id = c.InvoiceId LEFT JOIN l ON l.itemID = c.itemID)
SELECT patient_id, event_date,
       CAST(dense_rank() OVER (PARTITION BY patient_id ORDER BY event_date) AS INTEGER) AS day_no,
       event_type, source_id, detail
FROM ev WHERE event_date IS NOT NULL AND patient_id IN (SELECT pid FROM patients)
"""

AGE_AT_INDEX_BREAKDOWN = f"""
SELECT CAST(datesub('year', u.ptDob, DATE '@INDEX_START@') AS INTEGER) AS age_years, count(*) AS denominator,
       count(*) FILTER (WHERE det.remission) AS numerator,
       {rate_of('count(*) FILTER (WHERE det.remission)', 'count(*)')} AS rate
FROM (@DETAIL@) det JOIN users u ON u.uid = det.patient_id GROUP BY 1
"""

PROVIDER_REMISSION_RATES = f"""
SELECT p.doctorId AS provider_id, max(det.provider) AS provider, max(det.clinic) AS clinic,
       count(*) FILTER (WHERE det.remission) AS numerator, count(*) AS denominator,
       {rate_of('count(*) FILTER (WHERE det.remission)', 'count(*)')} AS rate
FROM (@DETAIL@) det JOIN patients p ON p.pid = det.patient_id GROUP BY 1
"""

EPISODE_OUTCOMES_ALL_HISTORY = """
SELECT a.patient_id, a.account_no, a.index_date, a.follow_up_date AS fu6_date, a.latest_score AS fu6_score,
       a.remission AS rem6, b.follow_up_date AS fu12_date, b.latest_score AS fu12_score, b.remission AS rem12
FROM (@OUTCOMES_6M@) a JOIN (@OUTCOMES_12M@) b ON b.patient_id = a.patient_id AND b.index_date = a.index_date
"""

PATIENT_DEMOGRAPHICS = f"""
SELECT x.account_no, p.pid, p.ControlNo AS control_no, u.ulname AS last_name, u.ufname AS first_name,
       u.ptDob AS dob, u.UserType AS user_type, x.episodes
FROM (SELECT account_no, count(*) AS episodes FROM ({INDEX_EPISODES}) e GROUP BY 1) x
JOIN patients p ON upper(rtrim(p.ControlNo)) = x.account_no JOIN users u ON u.uid = p.pid
"""


def render(sql: str, **params) -> str:
    for key, value in params.items():
        sql = sql.replace(f"@{key.upper()}@", str(value))
    missing = sorted(set(re.findall(r"@[A-Z0-9_]+@", sql)))
    if missing:
        raise ValueError(f"unfilled parameters: {missing}")
    return sql


def _period_params(months: int, as_of: dt.date) -> dict:
    p = measure_periods(as_of, spec_for(months))
    return dict(index_start=p.index_start, index_end=p.index_end, report_start=p.report_start,
                report_end=p.report_end, date_span=p.date_span, months=months)


def patient_detail_sql(months: int, as_of: dt.date = DEFAULT_AS_OF, numeric: bool = False) -> str:
    followup = LATEST_NUMERIC_FOLLOWUP if numeric else LATEST_FOLLOWUP
    return render(PATIENT_DETAIL.replace("@FOLLOWUP@", followup), **_period_params(months, as_of))


def reference_queries(as_of: dt.date = DEFAULT_AS_OF) -> dict[str, str]:
    """Reference SQL per query name, with default parameters filled in."""
    p6, p12 = _period_params(6, as_of), _period_params(12, as_of)
    out = {
        "phq_score_answers": PHQ_SCORE_ANSWERS,
        "qualifying_phq_events": QUALIFYING_PHQ_EVENTS,
        "first_qualifying_event": FIRST_QUALIFYING_EVENT,
        "index_episodes": INDEX_EPISODES,
        "episode_recurrence_summary": EPISODE_RECURRENCE_SUMMARY,
        "daily_phq_scores": DAILY_PHQ_SCORES,
        "episodes_in_window_6m": render(EPISODES_IN_WINDOW, **p6),
        "episodes_in_window_12m": render(EPISODES_IN_WINDOW, **p12),
        "followup_band_matches_6m": render(FOLLOWUP_BAND_MATCHES, **p6),
        "latest_followup_6m": render(LATEST_FOLLOWUP, **p6),
        "latest_followup_12m": render(LATEST_FOLLOWUP, **p12),
        "exclusion_reasons_6m": render(EXCLUSION_REASONS, **p6),
        "active_patient_users": ACTIVE_PATIENT_USERS,
        "alive_at_period_end": render(ALIVE_AT_PERIOD_END, **p6),
        "age_band_patients": render(AGE_BAND_PATIENTS, **p6),
        "facility_name_filter": FACILITY_NAME_FILTER,
        "provider_clinic_attribution": PROVIDER_CLINIC_ATTRIBUTION,
        "patient_home_facility": PATIENT_HOME_FACILITY,
        "diagnosis_code_lookup": DIAGNOSIS_CODE_LOOKUP,
        "hospice_exclusions": render(HOSPICE_EXCLUSIONS, **p6),
        "palliative_exclusions": render(PALLIATIVE_EXCLUSIONS, **p6),
        "bipolar_exclusions": render(BIPOLAR_EXCLUSIONS, **p6),
        "personality_exclusions": render(PERSONALITY_EXCLUSIONS, **p6),
        "problem_onset_dates": PROBLEM_ONSET_DATES,
        "live_problems_as_of": render(LIVE_PROBLEMS_AS_OF, cutoff=dt.date(2025, 12, 31)),
        "problem_visit_link": PROBLEM_VISIT_LINK,
        "shared_account_numbers": SHARED_ACCOUNT_NUMBERS,
        "death_date_profile": DEATH_DATE_PROFILE,
        "phq_value_profile": PHQ_VALUE_PROFILE,
        "code_set_diagnoses": CODE_SET_DIAGNOSES,
        "phq_screening_coverage": PHQ_SCREENING_COVERAGE,
        "referential_integrity_report": render(REFERENTIAL_INTEGRITY_REPORT, horizon=dt.date(2026, 12, 31)),
    }
    for months, params in ((6, p6), (12, p12)):
        detail = patient_detail_sql(months, as_of)
        numeric = patient_detail_sql(months, as_of, numeric=True)
        out[f"remission_{months}m_patient_detail"] = detail
        out[f"remission_{months}m_scorecard"] = render(SCORECARD.replace("@DETAIL@", detail), **params)
        out[f"remission_{months}m_scorecard_numeric"] = render(SCORECARD.replace("@DETAIL@", numeric), **params)
        out[f"clinic_remission_rates_{months}m"] = render(CLINIC_REMISSION_RATES.replace("@DETAIL@", detail), **params)
        out[f"org_remission_rate_{months}m"] = render(ORG_REMISSION_RATE.replace("@DETAIL@", detail), **params)
    out["remission_by_initial_severity"] = render(
        REMISSION_BY_INITIAL_SEVERITY.replace("@DETAIL@", patient_detail_sql(6, as_of)), **p6)
    detail = patient_detail_sql(6, as_of)
    out["patient_detail_preview"] = f"SELECT * FROM ({detail}) det ORDER BY patient_id LIMIT 1000"
    out["age_at_index_breakdown"] = render(AGE_AT_INDEX_BREAKDOWN.replace("@DETAIL@", detail), **p6)
    out["provider_remission_rates"] = PROVIDER_REMISSION_RATES.replace("@DETAIL@", detail)
    out["patient_demographics"] = PATIENT_DEMOGRAPHICS
    always = dict(index_start=dt.date(1900, 1, 1), index_end=dt.date(2200, 1, 1))
    out["episode_outcomes_all_history"] = render(
        EPISODE_OUTCOMES_ALL_HISTORY, outcomes_6m=render(LATEST_FOLLOWUP, months=6, **always),
        outcomes_12m=render(LATEST_FOLLOWUP, months=12, **always))
    for name, sql in (("depression_response_rates", DEPRESSION_RESPONSE_RATES),
                      ("severity_adjusted_clinic_rates", SEVERITY_ADJUSTED_CLINIC_RATES)):
        out[name] = sql.replace("@DETAIL@", patient_detail_sql(6, as_of))
    out["time_to_remission_curve"] = TIME_TO_REMISSION_CURVE
    out["stage_episodes"] = render(STAGED_EPISODES, start_6m=p6["index_start"], end_6m=p6["index_end"],
                                   start_12m=p12["index_start"], end_12m=p12["index_end"])
    out["diagnosed_patient_monitoring"] = DIAGNOSED_PATIENT_MONITORING
    out["undiagnosed_elevated_scores"] = UNDIAGNOSED_ELEVATED_SCORES
    out["patient_event_timeline"] = PATIENT_EVENT_TIMELINE
    out["clinic_episode_incidence"] = CLINIC_EPISODE_INCIDENCE
    out["followup_completion_rates"] = FOLLOWUP_COMPLETION_RATES.replace("@DETAIL@", patient_detail_sql(6, as_of))
    return out
