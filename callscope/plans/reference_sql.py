"""Reference SQL (DuckDB dialect) stating what many queries return.

Each constant is a complete query over the tables registered as views under
their own names, written independently of the Spark plans (plain SQL, exact
integer rounding) so tests can compare the two. Shared pieces are built by
small helpers; vocabularies are the same data the library uses.
"""

from __future__ import annotations

from callscope.functions import vocab as V

# Python str.isspace() characters as an RE2 class.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _case_map(x: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"(CASE {x} {whens} ELSE NULL END)"


def _in(x: str, values) -> str:
    return f"{x} IN ({', '.join(_q(v) for v in values)})"


def hround(n: str, d: str, k: int, scale: int = 1, fractional: bool = False) -> str:
    """Half-even rounding of scale*n/d to k places with exact integer arithmetic."""
    if fractional:
        nn = f"CAST(CAST({n} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
        dd = f"CAST(CAST({d} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    else:
        nn, dd = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    big_n = f"(abs({nn}) * {scale * 10**k})"
    big_d = f"abs({dd})"
    q = f"({big_n} // {big_d})"
    r = f"({big_n} % {big_d})"
    up = f"(CASE WHEN 2*{r} > {big_d} OR (2*{r} = {big_d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN {dd} = 0 OR {dd} IS NULL OR {nn} IS NULL THEN 0.0 ELSE "
            f"CAST(sign({nn}) * sign({dd}) * ({q} + {up}) AS DOUBLE) / {float(10**k)} END)")


def cap(x: str) -> str:
    return f"least(coalesce({x}, 0.0), 100.0)"


_NUM = r"^[+-]?(?:\p{Nd}(?:_?\p{Nd})*(?:\.(?:\p{Nd}(?:_?\p{Nd})*)?)?|\.\p{Nd}(?:_?\p{Nd})*)(?:e[+-]?\p{Nd}(?:_?\p{Nd})*)?$|^[+-]?(?:nan|inf|infinity)$"


def clean_language(raw: str) -> str:
    s = f"lower({trim_ws(raw)})"

    def token(sep: str) -> str:
        t = f"lower({trim_ws(f'split_part({s}, {_q(sep)}, 1)')})"
        resolved = f"coalesce({_case_map(t, V.LANGUAGE_ALIASES)}, {t})"
        return f"(CASE WHEN {_in(resolved, V.CANONICAL_LANGUAGES)} THEN {resolved} ELSE 'unknown' END)"

    seps = " ".join(f"WHEN strpos({s}, {_q(sep)}) > 0 THEN {token(sep)}"
                    for sep in V.LANGUAGE_SEPARATORS)
    return (f"(CASE WHEN {raw} IS NULL THEN 'unknown' "
            f"WHEN regexp_matches({s}, '^(?:\\?|{_WS})*$') OR regexp_matches({s}, '{_NUM}') "
            f"THEN 'unknown' "
            f"WHEN {_case_map(s, V.LANGUAGE_ALIASES)} IS NOT NULL THEN {_case_map(s, V.LANGUAGE_ALIASES)} "
            f"{seps} ELSE {s} END)")


def clean_region(raw: str) -> str:
    r = trim_ws(raw)
    m = f"coalesce({_case_map(f'lower({r})', V.REGION_ALIASES)}, upper({r}))"
    return (f"(CASE WHEN {raw} IS NULL OR {_in(r, V.REGION_JUNK)} THEN 'UNKNOWN' "
            f"WHEN {_in(m, V.REGIONS)} THEN {m} ELSE 'UNKNOWN' END)")


def clean_state(raw: str) -> str:
    s = trim_ws(raw)
    return (f"(CASE WHEN {raw} IS NULL OR {_in(s, V.STATE_JUNK)} OR lower({s}) = 'unknown' "
            f"THEN 'UNKNOWN' ELSE coalesce({_case_map(f'lower({s})', V.STATE_ALIASES)}, upper({s})) END)")


def clean_use_case(raw: str) -> str:
    f = trim_ws(raw)
    return (f"(CASE WHEN {raw} IS NULL OR {_in(f, V.USE_CASE_JUNK)} OR lower({f}) = 'unknown' "
            f"THEN 'UNKNOWN' ELSE coalesce({_case_map(f'lower({f})', V.USE_CASE_ALIASES)}, upper({f})) END)")


def geo_state(state: str, language: str) -> str:
    return (f"(CASE WHEN {state} = 'UNKNOWN' THEN coalesce({_case_map(language, V.LANGUAGE_STATE)}, "
            f"'UNKNOWN') ELSE {state} END)")


def geo_region(region: str, language: str) -> str:
    return (f"(CASE WHEN {region} = 'UNKNOWN' THEN coalesce({_case_map(language, V.LANGUAGE_REGION)}, "
            f"'UNKNOWN') ELSE {region} END)")


# ---------------------------------------------------------------- sessions

_ISO = r"^(\d{4}-\d{2}-\d{2})T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?(?:Z|[+-]\d{2}:\d{2})?$"
_PLAIN = r"^(\d{4}-\d{2}-\d{2}) ((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)$"
_DATE_WRAP = r'^\{\s*"\$date"\s*:\s*"([^"]*)"\s*\}$'

_CREATED = f"""
  SELECT session_id, created_at, c2,
    CASE WHEN regexp_matches(c2, '{_ISO}') THEN
           try_strptime(regexp_extract(c2, '{_ISO}', 1) || ' ' || regexp_extract(c2, '{_ISO}', 2),
                        '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(coalesce(nullif(rpad(substr(regexp_extract(c2, '{_ISO}', 3), 1, 6), 6, '0'), '000000'), '0') AS BIGINT))
         WHEN regexp_matches(c2, '{_PLAIN}') THEN
           try_strptime(regexp_extract(c2, '{_PLAIN}', 1) || ' ' || regexp_extract(c2, '{_PLAIN}', 2),
                        '%Y-%m-%d %H:%M:%S')
    END AS created_wall
  FROM (
    SELECT session_id, created_at,
      CASE WHEN starts_with({trim_ws('created_at')}, '{{')
           THEN {trim_ws(f"regexp_extract({trim_ws('created_at')}, '{_DATE_WRAP}', 1)")}
           ELSE {trim_ws('created_at')} END AS c2
    FROM (SELECT DISTINCT session_id, created_at FROM call_sessions)
  )
"""

_START = r"^(\d{4}-\d{2}-\d{2} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)$"

# One row per distinct call with every derived field (default mode).
CALLS = f"""
WITH docs AS (
  SELECT DISTINCT session_id, tenant, execution_id, created_at,
    call_info.StartTime AS start_time, call_info.Duration AS duration,
    call_info.AnswerTime AS answer_time, call_info.CallStatus AS call_status,
    model_data.disposition_code AS code, model_data.language_detected AS lang_raw,
    user_info."row".STATE AS state_raw, user_info."row".REGION AS region_raw,
    user_info."row".CAMPAIGN_NAME AS campaign_raw, user_info."row".CAMPAIGN_FLAG AS flag_raw
  FROM call_sessions
),
created AS ({_CREATED}),
calls0 AS (
  SELECT d.*, c.created_wall,
    coalesce(
      CASE WHEN regexp_matches(d.start_time, '{_START}') THEN try_strptime(d.start_time, '%Y-%m-%d %H:%M:%S') END,
      c.created_wall, TIMESTAMP '2020-01-01 00:00:00') AS event_ts,
    CASE WHEN regexp_matches(d.duration, '^-?[0-9]+$') THEN coalesce(TRY_CAST(d.duration AS INTEGER), 0) ELSE 0 END AS duration_sec,
    coalesce(d.answer_time IS NOT NULL AND d.answer_time <> '' AND lower(d.call_status) = 'completed', false) AS connected,
    CASE WHEN d.code IS NULL OR d.code = '' THEN 'none'
         WHEN {_in('upper(d.code)', V.SUCCESS_CODES)} THEN 'success'
         WHEN {_in('upper(d.code)', V.FAILURE_CODES)} THEN 'failure'
         ELSE 'other' END AS outcome,
    {clean_language('d.lang_raw')} AS language,
    {clean_state('d.state_raw')} AS state0,
    {clean_region('d.region_raw')} AS region0,
    {clean_use_case('d.flag_raw')} AS use_case,
    CASE WHEN d.campaign_raw IS NULL OR d.campaign_raw = '' THEN 'UNKNOWN' ELSE d.campaign_raw END AS campaign
  FROM docs d JOIN created c USING (session_id)
),
calls AS (
  SELECT *, CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS event_hour,
    {geo_state('state0', 'language')} AS state,
    {geo_region('region0', 'language')} AS region
  FROM calls0
)
"""

SCAN_SESSIONS = """
SELECT DISTINCT session_id, tenant, execution_id, created_at,
  call_info.StartTime AS start_time, call_info.Duration AS duration,
  call_info.AnswerTime AS answer_time, call_info.CallStatus AS call_status,
  model_data.disposition_code AS disposition_code,
  model_data.language_detected AS language_detected,
  user_info."row".STATE AS state, user_info."row".REGION AS region,
  user_info."row".CAMPAIGN_NAME AS campaign_name, user_info."row".CAMPAIGN_FLAG AS campaign_flag
FROM call_sessions
"""

SESSION_CREATED_AT = f"""
WITH created AS ({_CREATED})
SELECT DISTINCT session_id, CAST(timezone('UTC', created_wall) AS TIMESTAMPTZ) AS created_ts FROM created
"""

SESSION_EVENT_TIME = CALLS + "SELECT session_id, event_ts FROM calls"
SESSION_DURATION = CALLS + "SELECT session_id, duration_sec FROM calls"
SESSION_CONNECTED = CALLS + "SELECT session_id, connected FROM calls"
SESSION_OUTCOME = CALLS + "SELECT session_id, outcome FROM calls"
CLEAN_LANGUAGE = CALLS + "SELECT session_id, language FROM calls"
CLEAN_REGION = CALLS + "SELECT session_id, region0 AS region FROM calls"
CLEAN_STATE = CALLS + "SELECT session_id, state0 AS state FROM calls"
CLEAN_USE_CASE = CALLS + "SELECT session_id, use_case, campaign FROM calls"
INFER_GEO_FROM_LANGUAGE = CALLS + "SELECT session_id, state, region FROM calls"

SESSION_TIME_BUCKETS = CALLS + """
SELECT session_id, event_date, event_hour, strftime(event_date, '%d-%m-%Y') AS date_label,
  lpad(CAST(CASE WHEN event_hour % 12 = 0 THEN 12 ELSE event_hour % 12 END AS VARCHAR), 2, '0')
  || ':00:00 ' || CASE WHEN event_hour < 12 THEN 'AM' ELSE 'PM' END AS hour_label
FROM calls
"""

RAW_HOURLY_ROLLUP = CALLS + """
SELECT tenant, event_date, event_hour, coalesce(state_raw, '') AS raw_state,
  coalesce(region_raw, '') AS raw_region, coalesce(lower(lang_raw), 'unknown') AS raw_language,
  coalesce(flag_raw, 'UNKNOWN') AS raw_use_case, coalesce(campaign_raw, 'UNKNOWN') AS raw_campaign,
  count(*) AS total, CAST(sum(duration_sec) AS BIGINT) AS duration_sec,
  count(*) FILTER (WHERE connected) AS connected,
  count(*) FILTER (WHERE outcome <> 'none') AS disposed,
  count(*) FILTER (WHERE outcome = 'success') AS success,
  count(*) FILTER (WHERE outcome = 'failure') AS failure
FROM calls GROUP BY ALL
"""

_CAMPAIGN = CALLS + """,
campaign AS (
  SELECT tenant, event_date, event_hour, state, region, language, use_case, campaign,
    count(*) AS total, count(*) FILTER (WHERE connected) AS connected,
    count(*) FILTER (WHERE outcome <> 'none') AS disposed,
    CAST(sum(duration_sec) AS BIGINT) AS duration_sec,
    count(*) FILTER (WHERE outcome = 'success') AS success,
    count(*) FILTER (WHERE outcome = 'failure') AS failure
  FROM calls GROUP BY ALL
),
campaign2 AS (
  SELECT *, greatest(disposed - success - failure, 0) AS other, success + failure AS listen
  FROM campaign
),
hourly AS (
  SELECT tenant, state, use_case, language, region, event_date, event_hour,
    sum(total)::BIGINT AS total, sum(connected)::BIGINT AS connected,
    sum(disposed)::BIGINT AS disposed, sum(duration_sec)::BIGINT AS duration_sec,
    sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure,
    sum(other)::BIGINT AS other, sum(listen)::BIGINT AS listen
  FROM campaign2 GROUP BY ALL
)
"""

CAMPAIGN_HOURLY_ROLLUP = _CAMPAIGN + "SELECT * FROM campaign2"
HOURLY_ROLLUP = _CAMPAIGN + "SELECT * FROM hourly"

ROLLUP_RATES = _CAMPAIGN + f"""
SELECT tenant, state, use_case, language, region, event_date, event_hour,
  {hround('connected', 'total', 2, 100)} AS connected_rate,
  {hround('duration_sec', '60', 4)} AS duration_minutes,
  {hround('duration_sec', '3600', 4)} AS duration_hours,
  {hround('success + failure', 'connected', 2, 100)} AS success_rate,
  {hround('disposed', 'connected', 2, 100)} AS efficiency_rate,
  {hround('success + failure', 'connected', 6, 100)} AS listen_rate
FROM hourly
"""

ROLLUP_CONSERVATION_CHECK = _CAMPAIGN + """
SELECT s.tenant, s.sessions, coalesce(h.rollup_total, 0)::BIGINT AS rollup_total,
  coalesce(h.bad_rows, 0)::BIGINT AS bad_rows,
  s.sessions = coalesce(h.rollup_total, 0) AND coalesce(h.bad_rows, 0) = 0 AS ok
FROM (SELECT tenant, count(DISTINCT session_id) AS sessions FROM call_sessions GROUP BY tenant) s
LEFT JOIN (SELECT tenant, sum(total) AS rollup_total,
                  count(*) FILTER (WHERE disposed <> success + failure + other
                                      OR listen <> success + failure) AS bad_rows
           FROM hourly GROUP BY tenant) h USING (tenant)
"""

# ---------------------------------------------------------------- dashboard

_DEC_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _num(col: str) -> str:
    t = trim_ws(col)
    return f"coalesce(CASE WHEN regexp_matches({t}, '{_DEC_TEXT}') THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"


def _cnt(col: str) -> str:
    return f"coalesce(TRY_CAST(trunc({_num(col)}) AS BIGINT), 0)"


def _label_date(col: str) -> str:
    t = trim_ws(col)
    return (f"coalesce(CASE WHEN regexp_matches({t}, '^\\d{{2}}-\\d{{2}}-\\d{{4}}$') "
            f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END, "
            f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


TYPED_ROLLUP = f"""
WITH typed AS (
  SELECT coalesce(company_name, '') AS company_name, coalesce(state, '') AS state,
    coalesce(use_case, '') AS use_case, coalesce(language, '') AS language,
    coalesce(region, '') AS region, coalesce(date_text, '') AS date_text,
    coalesce(hour_text, '') AS hour_text, {_label_date('date_text')} AS date,
    {_cnt('total_calls')} AS total, {_cnt('connected_calls')} AS connected,
    {_num('total_duration_seconds')} AS duration_sec,
    {_cnt('positive_disposition')} AS success, {_cnt('negative_disposition')} AS failure,
    {_cnt('other_disposition')} AS other,
    CASE WHEN disposed_calls IS NULL THEN {_cnt('positive_disposition')} + {_cnt('negative_disposition')}
         ELSE {_cnt('disposed_calls')} END AS disposed
  FROM rollup_store
),
r AS (
  SELECT company_name, state, {clean_use_case("coalesce(use_case, 'UNKNOWN')")} AS use_case,
    {clean_language("coalesce(language, 'unknown')")} AS language, region, date_text, hour_text,
    date, total, connected, duration_sec, success, failure, other, disposed
  FROM typed
)
"""

READ_ROLLUP_CSV = TYPED_ROLLUP + "SELECT * FROM typed"

WRITE_ROLLUP_CSV = TYPED_ROLLUP + """
SELECT company_name, state, use_case, language, region, date_text, hour_text, any_value(date) AS date,
  sum(total)::BIGINT AS total, sum(connected)::BIGINT AS connected,
  CAST(sum(CAST(duration_sec AS DECIMAL(38,6))) AS DOUBLE) AS duration_sec,
  sum(success)::BIGINT AS success, sum(failure)::BIGINT AS failure,
  sum(other)::BIGINT AS other, sum(disposed)::BIGINT AS disposed
FROM typed GROUP BY company_name, state, use_case, language, region, date_text, hour_text
"""
RECLEAN_ROLLUP = TYPED_ROLLUP + "SELECT * FROM r"

_SUMS = """sum(total)::BIGINT AS total, sum(connected)::BIGINT AS connected,
  sum(success)::BIGINT AS positive, sum(failure)::BIGINT AS negative,
  sum(other)::BIGINT AS other, sum(disposed)::BIGINT AS disposed,
  sum(CAST(duration_sec AS DECIMAL(38,6))) AS dur"""


def _std(conn_den: str = "total") -> str:
    return (f"{cap(hround('positive', 'connected', 2, 100))} AS success, "
            f"{cap(hround('disposed', 'connected', 2, 100))} AS \"efficiencyRate\", "
            f"{hround('connected', conn_den, 2, 100)} AS \"connPct\"")


_STD_COLS = 'total, connected, positive, negative, other, disposed'

DASHBOARD_KPIS = TYPED_ROLLUP + f"""
, s AS (SELECT {_SUMS} FROM r),
c AS (SELECT count(*) FILTER (WHERE t > 0) AS companies_count
      FROM (SELECT company_name, sum(total) AS t FROM r GROUP BY company_name))
SELECT coalesce(total, 0)::BIGINT AS total_calls, coalesce(connected, 0)::BIGINT AS connected_calls,
  {hround('coalesce(connected, 0)', 'coalesce(total, 0)', 2, 100)} AS connect_rate,
  CAST(round_even(CAST({hround('coalesce(dur, 0)', '3600', 2, fractional=True)} AS DECIMAL(38,2)), 1) AS DOUBLE) AS total_hours,
  coalesce(positive, 0)::BIGINT AS positive, coalesce(negative, 0)::BIGINT AS negative,
  coalesce(other, 0)::BIGINT AS other, coalesce(disposed, 0)::BIGINT AS disposed,
  {hround('coalesce(disposed, 0)', 'coalesce(connected, 0)', 2, 100)} AS efficiency_rate,
  (coalesce(positive, 0) + coalesce(negative, 0))::BIGINT AS listen_count,
  {hround('coalesce(positive, 0) + coalesce(negative, 0)', 'coalesce(connected, 0)', 2, 100)} AS listen_rate,
  companies_count::BIGINT AS companies_count
FROM s, c
"""

COMPANY_BREAKDOWN = TYPED_ROLLUP + f"""
SELECT name, {_STD_COLS}, {_std()},
  {hround('dur', 'connected', 1, fractional=True)} AS mht, (positive + negative)::BIGINT AS listen,
  {hround('dur', '3600', 2, fractional=True)} AS "durationH"
FROM (SELECT company_name AS name, {_SUMS} FROM r GROUP BY company_name) WHERE total > 0
"""

REGION_BREAKDOWN = TYPED_ROLLUP + f"""
SELECT name, {_STD_COLS}, {_std()}
FROM (SELECT region AS name, {_SUMS} FROM r
      WHERE region IS NOT NULL AND region NOT IN ('', 'UNKNOWN') GROUP BY region)
"""

USE_CASE_BREAKDOWN = TYPED_ROLLUP + f"""
SELECT name, {_STD_COLS}, {_std()}
FROM (SELECT use_case AS name, {_SUMS} FROM r WHERE use_case <> 'UNKNOWN' GROUP BY use_case)
"""

LANGUAGE_BREAKDOWN = TYPED_ROLLUP + f"""
SELECT name, {_STD_COLS}, {_std('all_connected')}
FROM (
  SELECT array_to_string(list_transform(regexp_extract_all(language, '(\\p{{L}}+|[^\\p{{L}}]+)'),
           lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') AS name,
         g.*, (SELECT sum(connected) FROM r) AS all_connected
  FROM (SELECT language, {_SUMS} FROM r GROUP BY language) g
  WHERE language <> 'unknown'
)
"""

DATE_TREND = TYPED_ROLLUP + f"""
SELECT date, strftime(date, '%d %b %Y') AS d, {_STD_COLS}, {_std()}
FROM (SELECT date, {_SUMS} FROM r WHERE date IS NOT NULL GROUP BY date)
"""

_HOUR_RE = r"^(\d{1,2}):(\d{2}):(\d{2}) ([AP])M$"


def _sort_hour(t: str) -> str:
    h = f"TRY_CAST(regexp_extract({t}, '{_HOUR_RE}', 1) AS INTEGER)"
    m = f"TRY_CAST(regexp_extract({t}, '{_HOUR_RE}', 2) AS INTEGER)"
    s = f"TRY_CAST(regexp_extract({t}, '{_HOUR_RE}', 3) AS INTEGER)"
    pm = f"regexp_extract({t}, '{_HOUR_RE}', 4) = 'P'"
    return (f"(CASE WHEN regexp_matches({t}, '{_HOUR_RE}') AND {h} BETWEEN 1 AND 12 "
            f"AND {m} BETWEEN 0 AND 59 AND {s} BETWEEN 0 AND 59 "
            f"THEN {h} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END END)")


def _short_hour(t: str) -> str:
    h = _sort_hour(t)
    return (f"(CASE WHEN {h} IS NULL THEN {t} ELSE "
            f"CAST(CASE WHEN {h} % 12 = 0 THEN 12 ELSE {h} % 12 END AS VARCHAR) || ':' || "
            f"regexp_extract({t}, '{_HOUR_RE}', 2) || ' ' || CASE WHEN {h} < 12 THEN 'AM' ELSE 'PM' END END)")


HOUR_PROFILE = TYPED_ROLLUP + f"""
SELECT hour_text, {_short_hour('hour_text')} AS h, coalesce({_sort_hour('hour_text')}, 99)::INTEGER AS sort_hour,
  {_STD_COLS}, {_std()}
FROM (SELECT hour_text, {_SUMS} FROM r
      WHERE regexp_matches(hour_text, '^[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M$') GROUP BY hour_text)
"""

COMPANY_DATE_SERIES = TYPED_ROLLUP + f"""
SELECT company_name AS tenant, date, strftime(date, '%d %b %Y') AS d, total, connected, positive,
  {hround('dur', '3600', 2, fractional=True)} AS "durationH"
FROM (SELECT company_name, date, {_SUMS} FROM r WHERE date IS NOT NULL GROUP BY ALL)
"""

COMPANY_HOUR_SERIES = TYPED_ROLLUP + f"""
SELECT company_name AS tenant, hour_text, {_short_hour('hour_text')} AS h,
  coalesce({_sort_hour('hour_text')}, 99)::INTEGER AS sort_hour, total, connected, positive,
  {hround('dur', '3600', 2, fractional=True)} AS "durationH"
FROM (SELECT company_name, hour_text, {_SUMS} FROM r
      WHERE date IS NOT NULL AND hour_text IS NOT NULL GROUP BY ALL)
"""

# ------------------------------------------------------------------ billing

_DOC_DATE = ("CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 "
             "THEN CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) END")

LEDGERS = f"""
WITH cdocs AS (
  SELECT DISTINCT doc_id, tenant, year, month, day, stats.total_calls AS total_calls,
    stats.total_cost AS total_cost, stats.total_duration_seconds AS total_duration_seconds
  FROM call_billing
),
sdocs AS (
  SELECT DISTINCT doc_id, tenant, year, month, day, total_cost, total_production_cost,
    summary.total_sms_count AS total_sms_count, summary.total_sms_units AS total_sms_units
  FROM sms_billing
),
call_ledger AS (
  SELECT tenant, date, sum(coalesce(total_calls, 0))::BIGINT AS calls,
    sum(coalesce(CAST(total_cost AS DECIMAL(38,10)), 0)) AS cost,
    sum(coalesce(total_duration_seconds, 0))::BIGINT AS duration_sec
  FROM (SELECT *, {_DOC_DATE} AS date FROM cdocs) WHERE date IS NOT NULL GROUP BY tenant, date
),
sms_ledger AS (
  SELECT tenant, date,
    sum(coalesce(CAST(total_cost AS DECIMAL(38,10)), CAST(total_production_cost AS DECIMAL(38,10)), 0)) AS cost,
    sum(coalesce(total_sms_count, 0))::BIGINT AS sms_count,
    sum(coalesce(total_sms_units, 0))::BIGINT AS sms_units
  FROM (SELECT *, {_DOC_DATE} AS date FROM sdocs) WHERE date IS NOT NULL GROUP BY tenant, date
)
"""

SCAN_CALL_BILLING = LEDGERS + "SELECT * FROM cdocs"
SCAN_SMS_BILLING = LEDGERS + "SELECT * FROM sdocs"

BILLING_DOC_DATE = LEDGERS + f"""
SELECT doc_id, channel, tenant, date FROM (
  SELECT doc_id, 'call' AS channel, tenant, {_DOC_DATE} AS date FROM cdocs
  UNION ALL SELECT doc_id, 'sms', tenant, {_DOC_DATE} FROM sdocs) WHERE date IS NOT NULL
"""

DAILY_CALL_LEDGER = LEDGERS + (
    "SELECT tenant, date, calls, CAST(cost AS DOUBLE) AS cost, duration_sec FROM call_ledger")
DAILY_SMS_LEDGER = LEDGERS + (
    "SELECT tenant, date, CAST(cost AS DOUBLE) AS cost, sms_count, sms_units FROM sms_ledger")

_ACTIVE = ("CASE WHEN channel = 'call' THEN coalesce(calls, 0) > 0 OR coalesce(cost, 0) > 0 "
           "ELSE coalesce(sms_count, 0) > 0 OR coalesce(cost, 0) > 0 END")

LEDGER_HIGH_WATER_MARK = f"""
SELECT tenant, channel, max(CASE WHEN {_ACTIVE} THEN date END) AS last_active_date
FROM ledger_snapshot GROUP BY tenant, channel
"""

LEDGER_FRESHNESS = f"""
SELECT t.tenant,
  max(CASE WHEN l.channel = 'call' AND {_ACTIVE.replace('channel', 'l.channel')} THEN l.date END) AS latest_call_date,
  max(CASE WHEN l.channel = 'sms' AND {_ACTIVE.replace('channel', 'l.channel')} THEN l.date END) AS latest_sms_date,
  count(*) FILTER (WHERE l.channel = 'call')::BIGINT AS call_days_cached,
  count(*) FILTER (WHERE l.channel = 'sms')::BIGINT AS sms_days_cached
FROM tenants t LEFT JOIN ledger_snapshot l USING (tenant) GROUP BY t.tenant
"""

BILLING_AFTER_DATE = LEDGERS + f"""
, cut AS (
  SELECT tenant, channel, max(CASE WHEN {_ACTIVE} THEN date END) - 3 AS since
  FROM ledger_snapshot GROUP BY tenant, channel
),
docs AS (
  SELECT doc_id, 'call' AS channel, tenant, year, month, day FROM cdocs
  UNION ALL SELECT doc_id, 'sms', tenant, year, month, day FROM sdocs
)
SELECT doc_id, channel, tenant FROM docs LEFT JOIN cut USING (tenant, channel)
WHERE since IS NULL OR coalesce(year > year(since) OR (year = year(since) AND month > month(since))
  OR (year = year(since) AND month = month(since) AND day > day(since)), false)
"""


def _periods(d: str) -> str:
    """(period, start, end) rows for reference-date expression d (a DATE)."""
    w = f"({d} - CAST((isodow({d}) - 1) AS INTEGER))"
    m = f"date_trunc('month', {d})::DATE"
    f = (f"make_date(CASE WHEN month({d}) >= 4 THEN year({d}) ELSE year({d}) - 1 END, 4, 1)")

    def am(x: str, n: int) -> str:
        return f"CAST({x} - INTERVAL {n} MONTH AS DATE)"

    rows = [
        ("today", d, d), ("this_week", w, d), ("last_week", f"{w} - 7", f"{w} - 1"),
        ("current_month", m, d), ("last_month_same_date", am(m, 1), am(d, 1)),
        ("last_month_total", am(m, 1), f"{m} - 1"),
        ("last_month_same_day", am(d, 1), am(d, 1)), ("rolling_12m", am(d, 12), d),
        ("this_year", f, d), ("last_year", am(f, 12), f"{f} - 1"),
    ]
    return " UNION ALL ".join(
        f"SELECT {_q(p)} AS period, CAST({s} AS DATE) AS start, CAST({e} AS DATE) AS \"end\""
        for p, s, e in rows)


_REF = "DATE '2026-03-31'"

PERIOD_TOTALS = LEDGERS + f"""
, periods AS ({_periods(_REF)}),
grid AS (SELECT t.tenant, p.* FROM (SELECT DISTINCT tenant FROM tenants) t, periods p),
call_tot AS (
  SELECT g.tenant, g.period, g.start, coalesce(sum(c.calls), 0)::BIGINT AS calls,
    round_even(coalesce(sum(c.cost), 0), 2) AS cost,
    coalesce(sum(c.duration_sec), 0)::BIGINT AS duration_sec
  FROM grid g LEFT JOIN call_ledger c ON c.tenant = g.tenant AND c.date BETWEEN g.start AND g."end"
  GROUP BY g.tenant, g.period, g.start
),
sms_tot AS (
  SELECT g.tenant, g.period, round_even(coalesce(sum(s.cost), 0), 2) AS cost,
    coalesce(sum(s.sms_count), 0)::BIGINT AS sms_count,
    coalesce(sum(s.sms_units), 0)::BIGINT AS sms_units
  FROM grid g LEFT JOIN sms_ledger s ON s.tenant = g.tenant AND s.date BETWEEN g.start AND g."end"
  GROUP BY g.tenant, g.period
),
floored AS (
  SELECT c.tenant, c.period, greatest(c.calls, max(f.calls))::BIGINT AS calls,
    round_even(greatest(c.cost, max(CAST(f.cost AS DECIMAL(38,10)))), 2) AS cost,
    greatest(c.duration_sec, max(f.duration_sec))::BIGINT AS duration_sec
  FROM call_tot c LEFT JOIN floors f ON f.tenant = c.tenant AND f.period = c.period
    AND (f.period_start IS NULL OR f.period_start = c.start)
  GROUP BY c.tenant, c.period, c.calls, c.cost, c.duration_sec
)
"""

CALL_PERIOD_TOTALS = PERIOD_TOTALS + (
    "SELECT tenant, period, calls, CAST(cost AS DOUBLE) AS cost, duration_sec FROM call_tot")
SMS_PERIOD_TOTALS = PERIOD_TOTALS + (
    "SELECT tenant, period, CAST(cost AS DOUBLE) AS cost, sms_count, sms_units FROM sms_tot")
APPLY_PERIOD_FLOORS = PERIOD_TOTALS + (
    "SELECT tenant, period, calls, CAST(cost AS DOUBLE) AS cost, duration_sec FROM floored")

BILLING_GRAND_TOTALS = PERIOD_TOTALS + """
SELECT p.period,
  CAST(round_even(coalesce((SELECT sum(cost) FROM floored f WHERE f.period = p.period), 0), 2) AS DOUBLE) AS call_cost,
  coalesce((SELECT sum(calls) FROM floored f WHERE f.period = p.period), 0)::BIGINT AS call_calls,
  CAST(round_even(coalesce((SELECT sum(cost) FROM sms_tot s WHERE s.period = p.period), 0), 2) AS DOUBLE) AS sms_cost,
  coalesce((SELECT sum(sms_count) FROM sms_tot s WHERE s.period = p.period), 0)::BIGINT AS sms_count
FROM periods p
"""

LEDGER_PERIOD_JOIN = PERIOD_TOTALS + """
SELECT l.tenant, l.channel, l.date, p.period FROM (
  SELECT tenant, 'call' AS channel, date FROM call_ledger
  UNION ALL SELECT tenant, 'sms', date FROM sms_ledger) l
JOIN periods p ON l.date BETWEEN p.start AND p."end"
"""

BILLING_DAILY_EXPORT = LEDGERS + """
SELECT l.tenant, t.name, l.channel, l.date, l.calls, CAST(l.cost AS DOUBLE) AS cost,
  l.duration_sec, l.sms_count, l.sms_units
FROM (
  SELECT tenant, 'call' AS channel, date, calls, cost, duration_sec,
    NULL::BIGINT AS sms_count, NULL::BIGINT AS sms_units FROM call_ledger
  UNION ALL SELECT tenant, 'sms', date, NULL::BIGINT, cost, NULL::BIGINT, sms_count, sms_units
  FROM sms_ledger) l
LEFT JOIN tenants t USING (tenant)
WHERE l.date >= DATE '2024-04-01'
"""

REPORTING_PERIODS = LEDGERS + f"""
, dates AS (SELECT DISTINCT date AS ref_date FROM (SELECT {_DOC_DATE} AS date FROM cdocs) WHERE date IS NOT NULL)
SELECT ref_date, p.period, p.start, p."end" FROM dates, LATERAL ({_periods('ref_date')}) p
"""

FISCAL_CALENDAR = LEDGERS + f"""
, dates AS (SELECT DISTINCT date FROM (SELECT {_DOC_DATE} AS date FROM cdocs) WHERE date IS NOT NULL),
fy AS (
  SELECT date, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start,
    make_date(CASE WHEN month(date) >= 4 THEN year(date) ELSE year(date) - 1 END, 4, 1) AS fy_start
  FROM dates
)
SELECT date, week_start, week_start + 6 AS week_end, fy_start,
  make_date(year(fy_start) + 1, 3, 31) AS fy_end,
  'Apr ' || year(fy_start) || ' – Mar ' || (year(fy_start) + 1) AS this_year_label,
  'Apr ' || (year(fy_start) - 1) || ' – Mar ' || year(fy_start) AS last_year_label
FROM fy
"""

BILLING_REFERENCE_DATE = """
SELECT run_at, CAST(timezone('Asia/Kolkata', run_at) - INTERVAL 19 HOUR AS DATE) AS ref_date
FROM (SELECT DISTINCT created_at AS run_at FROM executions)
"""

# -------------------------------------------------------------- incremental

NEW_EXECUTIONS = """
SELECT DISTINCT e.tenant, e.execution_id FROM executions e
LEFT JOIN (SELECT DISTINCT tenant FROM run_state) s USING (tenant)
WHERE s.tenant IS NULL OR (
  e.created_at > TIMESTAMPTZ '2026-03-31 18:30:00+00' - INTERVAL 72 HOUR
  AND NOT EXISTS (SELECT 1 FROM done_executions d
                  WHERE d.tenant = e.tenant AND d.execution_id = e.execution_id))
"""

SESSIONS_OF_EXECUTIONS = f"""
WITH chosen AS ({NEW_EXECUTIONS})
SELECT DISTINCT c.session_id, c.tenant, c.execution_id FROM call_sessions c
JOIN chosen USING (tenant, execution_id)
"""


# ---------------------------------------------------- incremental (more)

def _ctes(*blocks: str) -> str:
    """Join several ``WITH a AS (...), b AS (...)`` blocks into one WITH list."""
    parts = [b.strip() for b in blocks]
    out = parts[0]
    for b in parts[1:]:
        assert b.upper().startswith("WITH ")
        out += ",\n" + b[5:]
    return "\n" + out + "\n"


_AS_OF = "TIMESTAMPTZ '2026-03-31 18:30:00+00'"

_SELECTION = f"""
WITH chosen AS ({NEW_EXECUTIONS}),
created_sel AS ({_CREATED}),
st AS (SELECT tenant, max(last_time) AS last_time FROM run_state GROUP BY tenant),
br AS (
  SELECT t.tenant,
    CASE WHEN st.tenant IS NULL THEN 'full'
         WHEN t.tenant IN (SELECT tenant FROM chosen) THEN 'executions'
         ELSE 'late' END AS branch, st.last_time
  FROM (SELECT DISTINCT tenant FROM call_sessions WHERE tenant NOT IN ('admin', 'local', 'config')) t
  LEFT JOIN st USING (tenant)
),
sel AS (
  SELECT DISTINCT d.session_id, d.tenant, b.branch
  FROM (SELECT DISTINCT session_id, tenant, execution_id FROM call_sessions) d
  JOIN br b USING (tenant) JOIN created_sel c USING (session_id)
  WHERE b.branch = 'full'
     OR (b.branch = 'executions' AND EXISTS (SELECT 1 FROM chosen x
                                             WHERE x.tenant = d.tenant AND x.execution_id = d.execution_id))
     OR (b.branch = 'late' AND timezone('UTC', c.created_wall) > b.last_time
         AND timezone('UTC', c.created_wall) <= {_AS_OF})
)
"""

SELECT_INCREMENTAL_SESSIONS = _SELECTION + "SELECT session_id, tenant, branch FROM sel"

UPSERT_ROLLUP = _ctes(CALLS, _SELECTION, TYPED_ROLLUP) + """,
delta AS (
  SELECT tenant AS company_name, state, use_case, language, region,
    strftime(event_date, '%d-%m-%Y') AS date_text,
    lpad(CAST(CASE WHEN event_hour % 12 = 0 THEN 12 ELSE event_hour % 12 END AS VARCHAR), 2, '0')
      || ':00:00 ' || CASE WHEN event_hour < 12 THEN 'AM' ELSE 'PM' END AS hour_text,
    count(*) AS total, count(*) FILTER (WHERE connected) AS connected,
    count(*) FILTER (WHERE outcome <> 'none') AS disposed,
    CAST(sum(duration_sec) AS DECIMAL(38,6)) AS duration_sec,
    count(*) FILTER (WHERE outcome = 'success') AS success,
    count(*) FILTER (WHERE outcome = 'failure') AS failure,
    count(*) FILTER (WHERE outcome NOT IN ('none', 'success', 'failure')) AS other,
    count(*) FILTER (WHERE outcome IN ('success', 'failure')) AS listen
  FROM calls WHERE session_id IN (SELECT session_id FROM sel) GROUP BY ALL
),
kept AS (
  SELECT company_name, state, use_case, language, region, date_text, hour_text, total, connected,
    disposed, CAST(duration_sec AS DECIMAL(38,6)) AS duration_sec, success, failure, other,
    success + failure AS listen
  FROM typed
  WHERE EXISTS (SELECT 1 FROM br WHERE branch <> 'full')
    AND company_name NOT IN (SELECT tenant FROM br WHERE branch = 'full')
)
SELECT company_name, state, use_case, language, region, date_text, hour_text,
  sum(total)::BIGINT AS total, sum(connected)::BIGINT AS connected, sum(disposed)::BIGINT AS disposed,
  CAST(sum(duration_sec) AS DOUBLE) AS duration_sec, sum(success)::BIGINT AS success,
  sum(failure)::BIGINT AS failure, sum(other)::BIGINT AS other, sum(listen)::BIGINT AS listen
FROM (SELECT * FROM kept UNION ALL SELECT * FROM delta) GROUP BY ALL
"""

ADVANCE_SESSION_STATE = f"""
WITH chosen AS ({NEW_EXECUTIONS}),
active AS (SELECT DISTINCT tenant FROM (SELECT tenant FROM call_sessions UNION ALL SELECT tenant FROM run_state)
           WHERE tenant NOT IN ('admin', 'local', 'config')),
old AS (SELECT tenant, execution_id, min(done_at) AS done_at FROM done_executions GROUP BY ALL),
new AS (
  SELECT c.tenant, c.execution_id, {_AS_OF} AS done_at FROM chosen c
  WHERE c.tenant IN (SELECT tenant FROM active)
    AND NOT EXISTS (SELECT 1 FROM old o WHERE o.tenant = c.tenant AND o.execution_id = c.execution_id)
)
SELECT tenant, execution_id, done_at FROM (SELECT * FROM old UNION ALL SELECT * FROM new)
QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY done_at DESC, execution_id DESC) <= 5000
"""

_REFRESH = LEDGERS + f"""
, docs AS (
  SELECT doc_id, tenant, 'call' AS channel, year, month, day, total_calls, total_cost,
    total_duration_seconds, NULL::DOUBLE AS total_production_cost, NULL::BIGINT AS total_sms_count,
    NULL::BIGINT AS total_sms_units FROM cdocs
  UNION ALL
  SELECT doc_id, tenant, 'sms', year, month, day, NULL::BIGINT, total_cost, NULL::BIGINT,
    total_production_cost, total_sms_count, total_sms_units FROM sdocs
),
hwm AS (SELECT tenant, channel, max(CASE WHEN {_ACTIVE} THEN date END) AS mark
        FROM ledger_snapshot GROUP BY tenant, channel),
pairs AS (SELECT DISTINCT tenant, channel FROM (SELECT tenant, channel FROM ledger_snapshot
                                                UNION ALL SELECT tenant, channel FROM docs)),
cut AS (
  SELECT p.tenant, p.channel, h.mark,
    CASE WHEN h.mark IS NULL THEN NULL
         WHEN h.mark > {_REF} THEN {_REF} - 3 ELSE h.mark - 3 END AS since
  FROM pairs p LEFT JOIN hwm h USING (tenant, channel)
),
fetched AS (
  SELECT d.* FROM docs d LEFT JOIN cut USING (tenant, channel)
  WHERE since IS NULL OR coalesce(year > year(since) OR (year = year(since) AND month > month(since))
    OR (year = year(since) AND month = month(since) AND day > day(since)), false)
),
fpairs AS (SELECT DISTINCT tenant, channel FROM fetched),
fresh AS (
  SELECT tenant, channel, date,
    CASE WHEN channel = 'call' THEN sum(coalesce(total_calls, 0)) END::BIGINT AS calls,
    sum(CASE WHEN channel = 'call' THEN coalesce(CAST(total_cost AS DECIMAL(38,10)), 0)
             ELSE coalesce(CAST(total_cost AS DECIMAL(38,10)), CAST(total_production_cost AS DECIMAL(38,10)), 0) END) AS cost,
    CASE WHEN channel = 'call' THEN sum(coalesce(total_duration_seconds, 0)) END::BIGINT AS duration_sec,
    CASE WHEN channel = 'sms' THEN sum(coalesce(total_sms_count, 0)) END::BIGINT AS sms_count,
    CASE WHEN channel = 'sms' THEN sum(coalesce(total_sms_units, 0)) END::BIGINT AS sms_units
  FROM (SELECT *, {_DOC_DATE} AS date FROM fetched) WHERE date IS NOT NULL
  GROUP BY tenant, channel, date
),
kept AS (
  SELECT l.tenant, l.channel, l.date, l.calls, CAST(l.cost AS DECIMAL(38,10)) AS cost, l.duration_sec,
    l.sms_count, l.sms_units
  FROM ledger_snapshot l LEFT JOIN cut c USING (tenant, channel)
  WHERE NOT EXISTS (SELECT 1 FROM fpairs f WHERE f.tenant = l.tenant AND f.channel = l.channel)
     OR (c.since IS NOT NULL AND l.date <= c.since)
),
refreshed AS (SELECT * FROM kept UNION ALL SELECT * FROM fresh)
"""

REFRESH_LEDGER_TAIL = _REFRESH + """
SELECT tenant, channel, date, calls, CAST(cost AS DOUBLE) AS cost, duration_sec, sms_count, sms_units
FROM refreshed
"""

GUARD_EMPTY_REFRESH = _REFRESH + """
SELECT p.tenant, p.channel,
  (SELECT count(DISTINCT doc_id) FROM fetched f WHERE f.tenant = p.tenant AND f.channel = p.channel)::BIGINT AS fetched,
  (SELECT count(DISTINCT doc_id) FROM fetched f WHERE f.tenant = p.tenant AND f.channel = p.channel) = 0
    AND EXISTS (SELECT 1 FROM ledger_snapshot l JOIN cut c USING (tenant, channel)
                WHERE l.tenant = p.tenant AND l.channel = p.channel
                  AND l.date > c.since) AS restored
FROM (SELECT DISTINCT tenant, channel FROM ledger_snapshot) p
"""

BILLING_RUN_STATUS = _REFRESH + """
, newest AS (SELECT tenant, channel, max(date) AS newest
             FROM (SELECT *, """ + _DOC_DATE + """ AS date FROM fetched) WHERE date IS NOT NULL
             GROUP BY tenant, channel),
last AS (SELECT c.tenant, c.channel,
           CASE WHEN n.newest IS NULL THEN c.mark WHEN c.mark IS NULL THEN n.newest
                ELSE greatest(n.newest, c.mark) END AS last_date
         FROM cut c LEFT JOIN newest n USING (tenant, channel))
SELECT t.tenant, TIMESTAMPTZ '2026-03-31 16:30:00+00' AS last_run,
  (SELECT count(*) FROM refreshed r WHERE r.tenant = t.tenant AND r.channel = 'call')::BIGINT AS call_days_cached,
  (SELECT count(*) FROM refreshed r WHERE r.tenant = t.tenant AND r.channel = 'sms')::BIGINT AS sms_days_cached,
  (SELECT max(last_date) FROM last l WHERE l.tenant = t.tenant AND l.channel = 'call') AS call_last_date,
  (SELECT max(last_date) FROM last l WHERE l.tenant = t.tenant AND l.channel = 'sms') AS sms_last_date
FROM (SELECT DISTINCT tenant FROM tenants) t
"""

TENANT_BILLING_SUMMARY = PERIOD_TOTALS + f"""
, led AS (SELECT tenant, 'call' AS channel, date, calls, cost, NULL::BIGINT AS sms_count FROM call_ledger
          UNION ALL SELECT tenant, 'sms', date, NULL::BIGINT, cost, sms_count FROM sms_ledger),
fresh AS (
  SELECT tenant,
    max(CASE WHEN channel = 'call' AND (coalesce(calls, 0) > 0 OR coalesce(cost, 0) > 0) THEN date END) AS latest_call_date,
    max(CASE WHEN channel = 'sms' AND (coalesce(sms_count, 0) > 0 OR coalesce(cost, 0) > 0) THEN date END) AS latest_sms_date,
    count(*) FILTER (WHERE channel = 'call') AS call_days_cached,
    count(*) FILTER (WHERE channel = 'sms') AS sms_days_cached
  FROM led GROUP BY tenant
)
SELECT t.tenant, t.name, t.ordinal, c.period, c.calls AS call_calls, CAST(c.cost AS DOUBLE) AS call_cost,
  c.duration_sec AS call_duration_sec, CAST(s.cost AS DOUBLE) AS sms_cost, s.sms_count, s.sms_units,
  f.latest_call_date, f.latest_sms_date, coalesce(f.call_days_cached, 0)::BIGINT AS call_days_cached,
  coalesce(f.sms_days_cached, 0)::BIGINT AS sms_days_cached
FROM tenants t JOIN call_tot c USING (tenant) JOIN sms_tot s ON s.tenant = c.tenant AND s.period = c.period
LEFT JOIN fresh f ON f.tenant = t.tenant
"""

BILLING_PERIOD_BACKFILL = LEDGERS + f"""
, refs AS (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS ref_date),
per AS (SELECT r.ref_date, p.* FROM refs r, LATERAL ({_periods('r.ref_date')}) p),
grid AS (SELECT t.tenant, per.* FROM (SELECT DISTINCT tenant FROM tenants) t, per),
call_tot AS (
  SELECT g.ref_date, g.tenant, g.period, g.start, coalesce(sum(c.calls), 0)::BIGINT AS calls,
    round_even(coalesce(sum(c.cost), 0), 2) AS cost, coalesce(sum(c.duration_sec), 0)::BIGINT AS duration_sec
  FROM grid g LEFT JOIN call_ledger c ON c.tenant = g.tenant AND c.date BETWEEN g.start AND g."end"
  GROUP BY g.ref_date, g.tenant, g.period, g.start
),
floored AS (
  SELECT c.ref_date, c.tenant, c.period, greatest(c.calls, max(f.calls))::BIGINT AS calls,
    round_even(greatest(c.cost, max(CAST(f.cost AS DECIMAL(38,10)))), 2) AS cost,
    greatest(c.duration_sec, max(f.duration_sec))::BIGINT AS duration_sec
  FROM call_tot c LEFT JOIN floors f ON f.tenant = c.tenant AND f.period = c.period
    AND (f.period_start IS NULL OR f.period_start = c.start)
  GROUP BY c.ref_date, c.tenant, c.period, c.calls, c.cost, c.duration_sec
),
sms_tot AS (
  SELECT g.ref_date, g.tenant, g.period, round_even(coalesce(sum(s.cost), 0), 2) AS cost,
    coalesce(sum(s.sms_count), 0)::BIGINT AS sms_count, coalesce(sum(s.sms_units), 0)::BIGINT AS sms_units
  FROM grid g LEFT JOIN sms_ledger s ON s.tenant = g.tenant AND s.date BETWEEN g.start AND g."end"
  GROUP BY g.ref_date, g.tenant, g.period
)
SELECT f.ref_date, f.tenant, f.period, f.calls, CAST(f.cost AS DOUBLE) AS cost, f.duration_sec,
  CAST(s.cost AS DOUBLE) AS sms_cost, s.sms_count, s.sms_units
FROM floored f JOIN sms_tot s USING (ref_date, tenant, period)
"""

SELECT_TENANTS = "SELECT DISTINCT tenant FROM call_sessions WHERE tenant NOT IN ('admin', 'local', 'config')"

DAILY_LEDGER_STORE = """
SELECT tenant, channel, date, cost, calls, duration_sec, sms_count, sms_units FROM ledger_snapshot
"""

CLEAN_SESSIONS = CALLS + """
SELECT session_id, tenant, execution_id, CAST(timezone('UTC', created_wall) AS TIMESTAMPTZ) AS created_ts,
  event_ts, event_date, event_hour, duration_sec, connected, outcome, language, state, region,
  use_case, campaign
FROM calls
"""


# Lenient parsing: trimmed fields, T or space and unpadded start times, and
# calls without a usable write time left out.
_START_L = r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{1,2}):(\d{1,2})$"


def _lenient_start(col: str) -> str:
    t = trim_ws(col)
    parts = [f"lpad(regexp_extract({t}, '{_START_L}', {i}), 2, '0')" for i in range(2, 7)]
    text = (f"regexp_extract({t}, '{_START_L}', 1) || '-' || {parts[0]} || '-' || {parts[1]} || ' ' || "
            f"{parts[2]} || ':' || {parts[3]} || ':' || {parts[4]}")
    return f"(CASE WHEN regexp_matches({t}, '{_START_L}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"


def _lenient(sql: str) -> str:
    """The looser parsing rules in SQL that starts with ``CALLS``."""
    return sql.replace(
    "CASE WHEN regexp_matches(d.start_time, '" + _START + "') THEN try_strptime(d.start_time, '%Y-%m-%d %H:%M:%S') END",
    _lenient_start("d.start_time"),
).replace(
    "coalesce(d.answer_time IS NOT NULL AND d.answer_time <> '' AND lower(d.call_status) = 'completed', false)",
    "coalesce(d.answer_time IS NOT NULL AND " + trim_ws("d.answer_time") + " <> '' AND lower("
    + trim_ws("d.call_status") + ") = 'completed', false)",
).replace(
    "CASE WHEN d.code IS NULL OR d.code = '' THEN 'none'",
    "CASE WHEN d.code IS NULL OR " + trim_ws("d.code") + " = '' THEN 'none'",
).replace(
    "WHEN " + _in("upper(d.code)", V.SUCCESS_CODES),
    "WHEN " + _in("upper(" + trim_ws("d.code") + ")", V.SUCCESS_CODES),
).replace(
    "WHEN " + _in("upper(d.code)", V.FAILURE_CODES),
    "WHEN " + _in("upper(" + trim_ws("d.code") + ")", V.FAILURE_CODES),
).replace(
    "  FROM docs d JOIN created c USING (session_id)",
    "  FROM docs d JOIN created c USING (session_id) WHERE c.created_wall IS NOT NULL",
)


HOURLY_ROLLUP_LENIENT = _lenient(_CAMPAIGN) + "SELECT * FROM hourly"
CLEAN_SESSIONS_LENIENT = _lenient(CLEAN_SESSIONS).replace("use_case, campaign\nFROM", f"use_case, {trim_ws('campaign')}\nFROM")

RAW_VALUE_REPORT = CALLS + f"""
SELECT field, raw, cleaned, count(*) AS sessions, count(DISTINCT tenant) AS tenants FROM (
  SELECT 'language' AS field, lang_raw AS raw, language AS cleaned, tenant FROM calls
  UNION ALL SELECT 'state', state_raw, state0, tenant FROM calls
  UNION ALL SELECT 'region', region_raw, region0, tenant FROM calls
  UNION ALL SELECT 'use_case', flag_raw, use_case, tenant FROM calls
  UNION ALL SELECT 'outcome', code, outcome, tenant FROM calls)
WHERE raw IS NOT NULL GROUP BY field, raw, cleaned
"""

USAGE_BILLING_RECONCILIATION = CALLS + LEDGERS.replace("WITH cdocs", ", cdocs") + """
, made AS (
  SELECT tenant, event_date AS date, count(*) AS n, count(*) FILTER (WHERE connected) AS c, sum(duration_sec)::BIGINT AS s
  FROM calls GROUP BY ALL
)
SELECT tenant, date, coalesce(n, 0), coalesce(c, 0), coalesce(s, 0), coalesce(calls, 0), coalesce(duration_sec, 0),
  coalesce(cost::DOUBLE, 0), coalesce(calls, 0) - coalesce(n, 0)
FROM made FULL JOIN call_ledger USING (tenant, date)
"""

LEDGER_CORRECTION_AUDIT = LEDGERS + f"""
, billed AS (
  SELECT tenant, 'call' AS channel, date, calls AS n, duration_sec AS u, cost FROM call_ledger
  UNION ALL SELECT tenant, 'sms', date, sms_count, sms_units, cost FROM sms_ledger
),
stored AS (
  SELECT tenant, channel, date, coalesce(CASE channel WHEN 'call' THEN calls ELSE sms_count END, 0) AS n,
    coalesce(CASE channel WHEN 'call' THEN duration_sec ELSE sms_units END, 0) AS u, coalesce(cost, 0) AS cost
  FROM (SELECT DISTINCT * FROM ledger_snapshot)
),
marks AS (
  SELECT tenant, channel, max(CASE WHEN {_ACTIVE} THEN date END) AS mark FROM ledger_snapshot GROUP BY ALL
)
SELECT tenant, channel, date,
  CASE WHEN s.n IS NULL THEN 'missing' WHEN b.n IS NULL THEN 'gone'
       WHEN s.n = b.n AND s.u = b.u AND round_even(s.cost, 2) = round_even(b.cost, 2) THEN 'same' ELSE 'changed' END,
  mark IS NULL OR date > least(mark, {_REF}) - 3,
  coalesce(s.n, 0), coalesce(b.n, 0), coalesce(s.cost::DOUBLE, 0), coalesce(b.cost::DOUBLE, 0)
FROM stored s FULL JOIN billed b USING (tenant, channel, date) LEFT JOIN marks USING (tenant, channel)
"""

IMPORT_LEDGER_JSON = r"""
WITH channels AS (
  SELECT tenant, unnest(['call', 'sms']) AS channel, body::JSON AS body FROM ledger_json WHERE json_valid(body)
),
days AS (
  SELECT tenant, channel, body -> channel AS found, unnest(json_keys(body -> channel)) AS day FROM channels
),
dated AS (
  SELECT tenant, channel, day::DATE AS date, map_extract_value(found::MAP(VARCHAR, JSON), day) AS m FROM days
  WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(day AS DATE) IS NOT NULL
)
SELECT tenant, channel, date, coalesce((m ->> 'cost')::DOUBLE, 0),
  CASE channel WHEN 'call' THEN coalesce((m ->> 'calls')::BIGINT, 0) END,
  CASE channel WHEN 'call' THEN coalesce((m ->> 'duration_sec')::BIGINT, 0) END,
  CASE channel WHEN 'sms' THEN coalesce((m ->> 'sms_count')::BIGINT, 0) END,
  CASE channel WHEN 'sms' THEN coalesce((m ->> 'sms_units')::BIGINT, 0) END
FROM dated
"""


def oracle_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query stated here."""
    names = [
        "SCAN_SESSIONS", "WRITE_ROLLUP_CSV", "HOURLY_ROLLUP_LENIENT", "SESSION_CREATED_AT", "SESSION_EVENT_TIME", "SESSION_TIME_BUCKETS",
        "SESSION_DURATION", "SESSION_CONNECTED", "SESSION_OUTCOME", "CLEAN_LANGUAGE",
        "CLEAN_REGION", "CLEAN_STATE", "CLEAN_USE_CASE", "INFER_GEO_FROM_LANGUAGE",
        "RAW_HOURLY_ROLLUP", "CAMPAIGN_HOURLY_ROLLUP", "HOURLY_ROLLUP", "ROLLUP_RATES",
        "ROLLUP_CONSERVATION_CHECK", "READ_ROLLUP_CSV", "RECLEAN_ROLLUP", "DASHBOARD_KPIS",
        "COMPANY_BREAKDOWN", "REGION_BREAKDOWN", "USE_CASE_BREAKDOWN", "LANGUAGE_BREAKDOWN",
        "DATE_TREND", "HOUR_PROFILE", "COMPANY_DATE_SERIES", "COMPANY_HOUR_SERIES",
        "SCAN_CALL_BILLING", "SCAN_SMS_BILLING", "BILLING_DOC_DATE", "DAILY_CALL_LEDGER",
        "DAILY_SMS_LEDGER", "LEDGER_HIGH_WATER_MARK", "LEDGER_FRESHNESS", "BILLING_AFTER_DATE",
        "CALL_PERIOD_TOTALS", "SMS_PERIOD_TOTALS", "APPLY_PERIOD_FLOORS", "BILLING_GRAND_TOTALS",
        "LEDGER_PERIOD_JOIN", "BILLING_DAILY_EXPORT", "REPORTING_PERIODS", "FISCAL_CALENDAR",
        "BILLING_REFERENCE_DATE", "NEW_EXECUTIONS", "SESSIONS_OF_EXECUTIONS",
        "SELECT_INCREMENTAL_SESSIONS", "UPSERT_ROLLUP", "ADVANCE_SESSION_STATE",
        "REFRESH_LEDGER_TAIL", "GUARD_EMPTY_REFRESH", "BILLING_RUN_STATUS",
        "TENANT_BILLING_SUMMARY", "BILLING_PERIOD_BACKFILL", "SELECT_TENANTS",
        "DAILY_LEDGER_STORE", "CLEAN_SESSIONS", "CLEAN_SESSIONS_LENIENT", "RAW_VALUE_REPORT",
        "USAGE_BILLING_RECONCILIATION", "LEDGER_CORRECTION_AUDIT", "IMPORT_LEDGER_JSON",
    ]
    g = globals()
    return {n.lower(): g[n] for n in names}
