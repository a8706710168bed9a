"""Reference SQL for the batch jobs in ``batch.py``, as an independent check.

Plain SQL over views named ``flights``, ``airlines`` and ``airports`` (run in
DuckDB by the tests). Each constant states what its job returns in a second,
independent formulation; the tests compare the two results.
"""

from flightlens.sources.schemas import FLIGHT_COLUMNS

_HOUR = "cast(trunc({c} / 100.0) as integer)"

_PATTERN = """case
    when DEPARTURE_DELAY > 0 and ARRIVAL_DELAY > 0 then 'PROPAGATED'
    when DEPARTURE_DELAY > 0 and ARRIVAL_DELAY <= 0 then 'COMPENSATED'
    when DEPARTURE_DELAY <= 0 and ARRIVAL_DELAY > 0 then 'NEW_DELAY'
    else 'ON_TIME' end"""

_HAVERSINE = """2 * 6371.0 * asin(sqrt(least(1.0,
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""

NINE = [
    "DEPARTURE_DELAY", "ARRIVAL_DELAY", "ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "ORIGIN_LATITUDE", "ORIGIN_LONGITUDE", "DEST_LATITUDE", "DEST_LONGITUDE",
]
TWELVE = [
    "AIRLINE", "AIRLINE_NAME", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "ORIGIN_AIRPORT_NAME", "ORIGIN_CITY", "ORIGIN_STATE", "ORIGIN_COUNTRY",
    "DEST_AIRPORT_NAME", "DEST_CITY", "DEST_STATE", "DEST_COUNTRY",
]

SCAN_FLIGHTS_SQL = "select * from flights"
SCAN_AIRLINES_SQL = "select IATA_CODE, AIRLINE from airlines"
SCAN_AIRPORTS_SQL = "select IATA_CODE, AIRPORT, CITY, STATE, COUNTRY, LATITUDE, LONGITUDE from airports"
AIRLINE_RENAME_SQL = "select IATA_CODE as AIRLINE_IATA_CODE, AIRLINE as AIRLINE_NAME from airlines"

ENRICH_AIRLINE_SQL = """
select f.FLIGHT_ID, f.AIRLINE, a.IATA_CODE as AIRLINE_IATA_CODE, a.AIRLINE as AIRLINE_NAME
from flights f left join airlines a on f.AIRLINE = a.IATA_CODE"""

_ROLE_SQL = """
select f.FLIGHT_ID, f.{key},
       p.AIRPORT as {p}_AIRPORT_NAME, p.CITY as {p}_CITY, p.STATE as {p}_STATE,
       p.COUNTRY as {p}_COUNTRY, p.LATITUDE as {p}_LATITUDE, p.LONGITUDE as {p}_LONGITUDE
from flights f left join airports p on f.{key} = p.IATA_CODE"""
ENRICH_ORIGIN_SQL = _ROLE_SQL.format(key="ORIGIN_AIRPORT", p="ORIGIN")
ENRICH_DEST_SQL = _ROLE_SQL.format(key="DESTINATION_AIRPORT", p="DEST")

ENRICHED_FLIGHTS_SQL = """
select f.*, a.IATA_CODE as AIRLINE_IATA_CODE, a.AIRLINE as AIRLINE_NAME,
       o.AIRPORT as ORIGIN_AIRPORT_NAME, o.CITY as ORIGIN_CITY, o.STATE as ORIGIN_STATE,
       o.COUNTRY as ORIGIN_COUNTRY, o.LATITUDE as ORIGIN_LATITUDE, o.LONGITUDE as ORIGIN_LONGITUDE,
       d.AIRPORT as DEST_AIRPORT_NAME, d.CITY as DEST_CITY, d.STATE as DEST_STATE,
       d.COUNTRY as DEST_COUNTRY, d.LATITUDE as DEST_LATITUDE, d.LONGITUDE as DEST_LONGITUDE
from flights f
left join airlines a on f.AIRLINE = a.IATA_CODE
left join airports o on f.ORIGIN_AIRPORT = o.IATA_CODE
left join airports d on f.DESTINATION_AIRPORT = d.IATA_CODE"""

DIMENSION_KEY_CHECK_SQL = """
select 'airlines' as "table", count(*) as "rows", count(distinct IATA_CODE) as distinct_codes,
       (select count(*) from (select IATA_CODE from airlines where IATA_CODE is not null
                              group by IATA_CODE having count(*) > 1)) as repeated_codes,
       count(*) - count(IATA_CODE) as null_codes
from airlines
union all
select 'airports', count(*), count(distinct IATA_CODE),
       (select count(*) from (select IATA_CODE from airports where IATA_CODE is not null
                              group by IATA_CODE having count(*) > 1)),
       count(*) - count(IATA_CODE)
from airports"""

UNMATCHED_CODES_SQL = """
select 'AIRLINE' as role, AIRLINE as code, count(*) as flights from flights
where AIRLINE is null or AIRLINE not in (select IATA_CODE from airlines where IATA_CODE is not null)
group by AIRLINE
union all
select 'ORIGIN', ORIGIN_AIRPORT, count(*) from flights
where ORIGIN_AIRPORT is null or ORIGIN_AIRPORT not in (select IATA_CODE from airports where IATA_CODE is not null)
group by ORIGIN_AIRPORT
union all
select 'DESTINATION', DESTINATION_AIRPORT, count(*) from flights
where DESTINATION_AIRPORT is null
   or DESTINATION_AIRPORT not in (select IATA_CODE from airports where IATA_CODE is not null)
group by DESTINATION_AIRPORT"""

FIRST_FIVE_FLIGHTS_SQL = "select * from flights order by FLIGHT_ID limit 5"

NULL_PROFILE_SQL = "\nunion all\n".join(
    f"select '{c}' as \"column\", count(*) as \"rows\", count(*) - count({c}) as nulls from flights"
    for c in FLIGHT_COLUMNS
)

DUPLICATE_COUNT_SQL = """
select count(*) as "rows", (select count(*) from (select distinct * from flights)) as distinct_rows,
       count(*) - (select count(*) from (select distinct * from flights)) as duplicate_rows
from flights"""

DROP_EXACT_DUPLICATES_SQL = "select distinct * from flights"

DELAY_DIFF_SQL = """
select FLIGHT_ID, DEPARTURE_DELAY, ARRIVAL_DELAY, ARRIVAL_DELAY - DEPARTURE_DELAY as DEPARTURE_VS_ARRIVAL_DIFF
from flights"""

DELAY_PATTERN_SQL = f"select FLIGHT_ID, DEPARTURE_DELAY, ARRIVAL_DELAY, {_PATTERN} as delay_pattern from flights"

PATTERN_COUNTS_SQL = f"select {_PATTERN} as delay_pattern, count(*) as count from flights group by 1"

CONDITIONAL_DELAY_PROB_SQL = """
select count(*) filter (where DEPARTURE_DELAY > 0) as delayed_departures,
       count(*) filter (where DEPARTURE_DELAY > 0 and ARRIVAL_DELAY > 0) as delayed_both,
       count(*) filter (where DEPARTURE_DELAY > 0 and ARRIVAL_DELAY > 0)::double
         / nullif(count(*) filter (where DEPARTURE_DELAY > 0), 0) as probability
from flights"""

DELAYED_DEPARTURES_SQL = """
select FLIGHT_ID, DEPARTURE_DELAY, ARRIVAL_DELAY, coalesce(ARRIVAL_DELAY > 0, false) as ARRIVAL_ALSO_DELAYED
from flights where DEPARTURE_DELAY > 0"""

# Late arrivals and their minutes by cause.
DELAY_CAUSE_BREAKDOWN_SQL = """
select YEAR, MONTH, AIRLINE, count(*) as FLIGHTS,
       coalesce(sum(AIR_SYSTEM_DELAY), 0) as AIR_SYSTEM_DELAY, coalesce(sum(SECURITY_DELAY), 0) as SECURITY_DELAY,
       coalesce(sum(AIRLINE_DELAY), 0) as AIRLINE_DELAY, coalesce(sum(LATE_AIRCRAFT_DELAY), 0) as LATE_AIRCRAFT_DELAY,
       coalesce(sum(WEATHER_DELAY), 0) as WEATHER_DELAY
from flights where ARRIVAL_DELAY >= 15 group by all"""

# Each flown flight and the same aircraft's flight before it that day.
AIRCRAFT_ROTATION_DELAYS_SQL = """
with f as (
  select distinct on (FLIGHT_ID) * from flights where TAIL_NUMBER is not null and CANCELLED = 0)
select FLIGHT_ID, TAIL_NUMBER, row_number() over d as LEG, lag(FLIGHT_ID) over d as PREVIOUS_FLIGHT_ID,
       lag(ARRIVAL_DELAY) over d as PREVIOUS_ARRIVAL_DELAY, DEPARTURE_DELAY
from f window d as (partition by TAIL_NUMBER, YEAR, MONTH, DAY order by SCHEDULED_DEPARTURE nulls first, FLIGHT_ID)"""

# Follows each cascade flight by flight.
DELAY_CASCADES_SQL = """
with recursive f as (
  select distinct on (FLIGHT_ID) * from flights where TAIL_NUMBER is not null and CANCELLED = 0),
legs as (
  select *, row_number() over d as leg, coalesce(lag(ARRIVAL_DELAY) over d > 0 and DEPARTURE_DELAY > 0, false) as knocked
  from (select * replace (case when isnan(ARRIVAL_DELAY) then null else ARRIVAL_DELAY end as ARRIVAL_DELAY,
                          case when isnan(DEPARTURE_DELAY) then null else DEPARTURE_DELAY end as DEPARTURE_DELAY) from f)
  window d as (partition by TAIL_NUMBER, YEAR, MONTH, DAY order by SCHEDULED_DEPARTURE nulls first, FLIGHT_ID)),
walk as (
  select FLIGHT_ID as first_id, ARRIVAL_DELAY as first_delay, 0.0::double as minutes, FLIGHT_ID, TAIL_NUMBER, YEAR, MONTH, DAY, leg, 1 as n
  from legs where ARRIVAL_DELAY > 0 and not knocked
  union all
  select w.first_id, w.first_delay, w.minutes + l.DEPARTURE_DELAY, l.FLIGHT_ID, l.TAIL_NUMBER, l.YEAR, l.MONTH, l.DAY, l.leg, w.n + 1
  from walk w join legs l on l.TAIL_NUMBER = w.TAIL_NUMBER and l.YEAR = w.YEAR and l.MONTH = w.MONTH and l.DAY = w.DAY and l.leg = w.leg + 1
  where l.knocked)
select first_id as FIRST_FLIGHT_ID, arg_max(FLIGHT_ID, n) as LAST_FLIGHT_ID, any_value(TAIL_NUMBER) as TAIL_NUMBER,
       max(n)::bigint as FLIGHTS, any_value(first_delay) as FIRST_ARRIVAL_DELAY, arg_max(minutes, n) as KNOCK_ON_MINUTES
from walk group by first_id"""

DELAY_FLAGS_SQL = """
select FLIGHT_ID,
       case when DEPARTURE_DELAY > 0 then 'SIM' else 'NÃO' end as LIKELY_DEPARTURE_DELAY,
       case when ARRIVAL_DELAY > 0 then 'SIM' else 'NÃO' end as LIKELY_ARRIVAL_DELAY
from flights"""

DELAY_PROPAGATION_REPORT_SQL = f"""
with p as (select {_PATTERN} as pat, DEPARTURE_DELAY, ARRIVAL_DELAY from flights)
select 'PROPAGATED' as metric, count(*) filter (where pat = 'PROPAGATED')::double as value from p
union all select 'COMPENSATED', count(*) filter (where pat = 'COMPENSATED')::double from p
union all select 'NEW_DELAY', count(*) filter (where pat = 'NEW_DELAY')::double from p
union all select 'ON_TIME', count(*) filter (where pat = 'ON_TIME')::double from p
union all select 'P_ARRIVAL_GIVEN_DEPARTURE',
  count(*) filter (where DEPARTURE_DELAY > 0 and ARRIVAL_DELAY > 0)::double / nullif(count(*) filter (where DEPARTURE_DELAY > 0), 0) from p"""

PATTERN_COUNTS_BY_AIRLINE_SQL = f"""
select f.AIRLINE, a.AIRLINE as AIRLINE_NAME, {_PATTERN} as delay_pattern, count(*) as flights
from flights f left join airlines a on f.AIRLINE = a.IATA_CODE
group by 1, 2, 3"""

CONDITIONAL_PROB_BY_ORIGIN_SQL = """
select f.ORIGIN_AIRPORT, p.AIRPORT as ORIGIN_AIRPORT_NAME, count(*) as flights,
       count(*) filter (where DEPARTURE_DELAY > 0) as delayed_departures,
       count(*) filter (where DEPARTURE_DELAY > 0 and ARRIVAL_DELAY > 0) as delayed_both,
       count(*) filter (where DEPARTURE_DELAY > 0 and ARRIVAL_DELAY > 0)::double
         / nullif(count(*) filter (where DEPARTURE_DELAY > 0), 0) as probability
from flights f left join airports p on f.ORIGIN_AIRPORT = p.IATA_CODE
group by 1, 2"""

ROUTE_DISTANCE_CHECK_SQL = f"""
select f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT, count(*) as flights, avg(f.DISTANCE) as mean_distance_miles,
       any_value({_HAVERSINE.format(lat1="o.LATITUDE", lon1="o.LONGITUDE", lat2="d.LATITUDE", lon2="d.LONGITUDE")})
         as haversine_km
from flights f
left join airports o on f.ORIGIN_AIRPORT = o.IATA_CODE
left join airports d on f.DESTINATION_AIRPORT = d.IATA_CODE
where f.ORIGIN_AIRPORT is not null and f.DESTINATION_AIRPORT is not null
group by 1, 2"""

DELAY_BY_DEPARTURE_HOUR_SQL = f"""
select {_HOUR.format(c="SCHEDULED_DEPARTURE")} as DEPARTURE_HOUR, count(*) as flights,
       avg(DEPARTURE_DELAY) as mean_departure_delay, avg(ARRIVAL_DELAY) as mean_arrival_delay,
       count(*) filter (where DEPARTURE_DELAY > 0)::double / count(*) as delayed_share
from flights group by 1"""

CORR_ACTUAL_DELAYS_SQL = """
select case when isnan(c) then null else c end as corr
from (select corr(DEPARTURE_DELAY, ARRIVAL_DELAY) as c from flights
      where DEPARTURE_DELAY is not null and ARRIVAL_DELAY is not null)"""

CALENDAR_FEATURES_SQL = f"""
select FLIGHT_ID, DAY_OF_WEEK::integer as DAY_OF_WEEK, MONTH::integer as MONTH,
       {_HOUR.format(c="SCHEDULED_DEPARTURE")} as DEPARTURE_HOUR,
       {_HOUR.format(c="SCHEDULED_ARRIVAL")} as ARRIVAL_HOUR
from flights"""

# Exact AUC as the Mann-Whitney statistic with average ranks for ties.
AUC_ROC_SQL = """
with r as (
  select (ARRIVAL_DELAY > 0) as pos, rank() over (order by DEPARTURE_DELAY) as lo,
         count(*) over (partition by DEPARTURE_DELAY) as ties
  from flights where DEPARTURE_DELAY is not null and ARRIVAL_DELAY is not null),
s as (select count(*) filter (where pos)::double as p, count(*) filter (where not pos)::double as n,
             sum(case when pos then lo + (ties - 1) / 2.0 else 0 end) as rank_sum from r)
select case when p = 0 or n = 0 then null else (rank_sum - p * (p + 1) / 2.0) / (p * n) end as auc from s"""

RMSE_SQL = """
select sqrt(avg(pow(ARRIVAL_DELAY - DEPARTURE_DELAY, 2))) as rmse
from flights where DEPARTURE_DELAY is not null and ARRIVAL_DELAY is not null"""


def _stats_cte() -> str:
    cols = ",\n  ".join(
        f"quantile_cont({c}, 0.25) as {c}_q1, quantile_cont({c}, 0.5) as {c}_med, quantile_cont({c}, 0.75) as {c}_q3"
        for c in NINE
    )
    return f"e as ({ENRICHED_FLIGHTS_SQL}),\ns as (select\n  {cols}\n  from e)"


def _clamped(c: str, value: str) -> str:
    lo = f"(s.{c}_q1 - 1.5 * (s.{c}_q3 - s.{c}_q1))"
    hi = f"(s.{c}_q3 + 1.5 * (s.{c}_q3 - s.{c}_q1))"
    return f"case when {value} < {lo} then {lo} when {value} > {hi} then {hi} else {value} end"


_STATS = _stats_cte()

COLUMN_PROFILE_SQL = f"""
with e as ({ENRICHED_FLIGHTS_SQL})
""" + "\nunion all\n".join(
    f"select '{c}' as \"column\", avg({c}) as mean, stddev_samp({c}) as stddev, "
    f"quantile_cont({c}, 0.25) as q1, quantile_cont({c}, 0.5) as median, quantile_cont({c}, 0.75) as q3 from e"
    for c in NINE
)

IMPUTE_MEDIAN_SQL = f"""
with {_STATS}
select e.FLIGHT_ID, {", ".join(f"coalesce(e.{c}, s.{c}_med) as {c}" for c in NINE)}
from e, s"""

CLAMP_IQR_SQL = f"""
with {_STATS}
select e.FLIGHT_ID, {", ".join(_clamped(c, f"e.{c}") + f" as {c}" for c in NINE)}
from e, s"""

FILL_UNKNOWN_SQL = f"""
with e as ({ENRICHED_FLIGHTS_SQL})
select FLIGHT_ID, {", ".join(f"coalesce({c}, 'UNKNOWN') as {c}" for c in TWELVE)}
from e"""

CLEANED_FLIGHTS_SQL = f"""
with {_STATS}
select e.* exclude ({", ".join(NINE + TWELVE)}),
       {", ".join(_clamped(c, f"coalesce(e.{c}, s.{c}_med)") + f" as {c}" for c in NINE)},
       {", ".join(f"coalesce(e.{c}, 'UNKNOWN') as {c}" for c in TWELVE)}
from e, s"""

CLEAN_FLIGHTS_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL})
select FLIGHT_ID, {", ".join(NINE + TWELVE)} from c"""

DESCRIBE_LABEL_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL})
select 'count' as statistic, count(ARRIVAL_DELAY)::double as value from c
union all select 'mean', avg(ARRIVAL_DELAY) from c
union all select 'stddev', stddev_samp(ARRIVAL_DELAY) from c
union all select 'min', min(ARRIVAL_DELAY) from c
union all select 'max', max(ARRIVAL_DELAY) from c"""

LABEL_PROJECTION_SQL = f"with c as ({CLEANED_FLIGHTS_SQL}) select FLIGHT_ID, ARRIVAL_DELAY as label from c"

DELAY_RATIO_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL})
select FLIGHT_ID, ARRIVAL_DELAY, SCHEDULED_TIME,
       case when SCHEDULED_TIME > 0 then ARRIVAL_DELAY / SCHEDULED_TIME else 0.0::double end as DELAY_RATIO
from c"""

_HAV_CLEANED = _HAVERSINE.format(lat1="ORIGIN_LATITUDE", lon1="ORIGIN_LONGITUDE",
                                 lat2="DEST_LATITUDE", lon2="DEST_LONGITUDE")

HAVERSINE_DISTANCE_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL})
select FLIGHT_ID, ORIGIN_LATITUDE, ORIGIN_LONGITUDE, DEST_LATITUDE, DEST_LONGITUDE,
       {_HAV_CLEANED} as HAVERSINE_DISTANCE
from c"""

ENGINEER_FEATURES_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL})
select FLIGHT_ID,
       case when SCHEDULED_TIME > 0 then ARRIVAL_DELAY / SCHEDULED_TIME else 0.0::double end as DELAY_RATIO,
       {_HAV_CLEANED} as HAVERSINE_DISTANCE,
       DAY_OF_WEEK::integer as DAY_OF_WEEK, MONTH::integer as MONTH,
       {_HOUR.format(c="SCHEDULED_DEPARTURE")} as DEPARTURE_HOUR,
       {_HOUR.format(c="SCHEDULED_ARRIVAL")} as ARRIVAL_HOUR
from c"""

BINARY_TARGETS_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL})
select FLIGHT_ID,
       case when DEPARTURE_DELAY > 0 then 1.0::double else 0.0::double end as DEPARTURE_DELAYED,
       case when ARRIVAL_DELAY > 0 then 1.0::double else 0.0::double end as ARRIVAL_DELAYED
from c"""

DISTANCE_BUCKET_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL})
select FLIGHT_ID, DISTANCE,
       case when DISTANCE is null then null
            when DISTANCE < 500 then 0.0::double when DISTANCE < 1000 then 1.0::double
            when DISTANCE < 1500 then 2.0::double when DISTANCE < 2000 then 3.0::double
            else 4.0::double end as DISTANCE_BUCKET
from c"""

PREDICTION_FANOUT_SIZE_SQL = """
select sum(n)::bigint as "rows", count(*)::bigint as distinct_keys,
       coalesce(sum(n * n), 0)::bigint as joined_rows, coalesce(max(n * n), 0)::bigint as largest_key_rows
from (select FLIGHT_NUMBER, count(*) as n from flights where FLIGHT_NUMBER is not null group by 1)"""

# Latest message per flight (greatest EVENT_TIME, then FEED_SEQ) over one copy of each flights row.
FLIGHT_STATUS_UPSERT_SQL = """
with latest as (
  select * from (select *, row_number() over (partition by FLIGHT_ID order by EVENT_TIME desc, FEED_SEQ desc) rn
                 from flight_feed) where rn = 1),
base as (select distinct on (FLIGHT_ID) * from flights order by FLIGHT_ID)
select coalesce(l.FLIGHT_ID, b.FLIGHT_ID) as FLIGHT_ID,
  case when l.FLIGHT_ID is not null then upper(trim(l.STATUS))
       when b.CANCELLED = 1 then 'CANCELLED' when b.DIVERTED = 1 then 'DIVERTED' else 'ARRIVED' end as STATUS,
  case when l.FLIGHT_ID is not null then l.AIRLINE else b.AIRLINE end as AIRLINE,
  case when l.FLIGHT_ID is not null then l.FLIGHT_NUMBER else b.FLIGHT_NUMBER end as FLIGHT_NUMBER,
  case when l.FLIGHT_ID is not null then l.ORIGIN_AIRPORT else b.ORIGIN_AIRPORT end as ORIGIN_AIRPORT,
  case when l.FLIGHT_ID is not null then l.DESTINATION_AIRPORT else b.DESTINATION_AIRPORT end as DESTINATION_AIRPORT,
  case when l.FLIGHT_ID is not null then l.SCHEDULED_DEPARTURE else b.SCHEDULED_DEPARTURE end as SCHEDULED_DEPARTURE,
  case when l.FLIGHT_ID is not null then l.DEPARTURE_DELAY else b.DEPARTURE_DELAY end as DEPARTURE_DELAY,
  case when l.FLIGHT_ID is not null then l.ARRIVAL_DELAY else b.ARRIVAL_DELAY end as ARRIVAL_DELAY,
  l.EVENT_TIME as LAST_EVENT_TIME
from base b full outer join latest l on b.FLIGHT_ID = l.FLIGHT_ID"""

_LABELS = "\n  union all ".join(f"select '{c}' as \"column\", {c} as label from c" for c in TWELVE)

# Vocabulary: labels ranked by descending count, ties by label.
STRING_INDEX_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL}),
l as ({_LABELS}),
n as (select "column", label, count(*) as cnt from l group by 1, 2)
select "column", label, cnt::bigint as "rows",
       (row_number() over (partition by "column" order by cnt desc, label) - 1)::integer as label_index
from n"""

_LABELS_BY_ROW = "\n  union all ".join(
    f"select FLIGHT_ID, '{c}' as \"column\", {c} as label from c" for c in TWELVE
)

ONE_HOT_ENCODE_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL}),
v as ({STRING_INDEX_SQL}),
s as (select "column", count(*)::integer as size from v group by 1),
r as ({_LABELS_BY_ROW})
select r.FLIGHT_ID, r."column", s.size, v.label_index as slot
from r join s on r."column" = s."column"
left join v on r."column" = v."column" and r.label = v.label"""

_SCALED = [
    "DISTANCE_BUCKET", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "HAVERSINE_DISTANCE", "DEPARTURE_HOUR", "ARRIVAL_HOUR", "DELAY_RATIO", "DAY_OF_WEEK", "MONTH",
]


def _z(c: str) -> str:
    sd = f"stddev_samp({c}) over ()"
    return f"case when {sd} = 0 then 0.0::double else ({c} - avg({c}) over ()) / {sd} end as {c}_Z"


# z-scores of the non-one-hot feature slots over all cleaned, engineered rows.
STANDARD_SCALE_SQL = f"""
with c as ({CLEANED_FLIGHTS_SQL}),
f as (
  select FLIGHT_ID,
         case when DISTANCE < 500 then 0.0 when DISTANCE < 1000 then 1.0 when DISTANCE < 1500 then 2.0
              when DISTANCE < 2000 then 3.0 else 4.0 end::double as DISTANCE_BUCKET,
         DEPARTURE_DELAY, ARRIVAL_DELAY, ELAPSED_TIME, AIR_TIME, DISTANCE,
         {_HAV_CLEANED} as HAVERSINE_DISTANCE,
         {_HOUR.format(c="SCHEDULED_DEPARTURE")}::double as DEPARTURE_HOUR,
         {_HOUR.format(c="SCHEDULED_ARRIVAL")}::double as ARRIVAL_HOUR,
         case when SCHEDULED_TIME > 0 then ARRIVAL_DELAY / SCHEDULED_TIME else 0.0::double end as DELAY_RATIO,
         DAY_OF_WEEK::double as DAY_OF_WEEK, MONTH::double as MONTH
  from c)
select FLIGHT_ID, {", ".join(_z(c) for c in _SCALED)} from f"""

# Compares the shares of all values in a month and before it, whether the month has them or not.
INPUT_DRIFT_SQL = f"""
with flights_and_upcoming as (
  select YEAR, MONTH, DAY_OF_WEEK, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL, DISTANCE from flights
  union all
  select YEAR, MONTH, DAY_OF_WEEK, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL, DISTANCE from upcoming_flights),
e as ({ENRICHED_FLIGHTS_SQL.replace("from flights f", "from flights_and_upcoming f")}),
features as (
  select YEAR, MONTH, {", ".join(f"coalesce({c}, 'UNKNOWN') as {c}" for c in TWELVE)},
         coalesce(DAY_OF_WEEK::varchar, '-') as DAY_OF_WEEK,
         coalesce(({_HOUR.format(c="SCHEDULED_DEPARTURE")})::varchar, '-') as DEPARTURE_HOUR,
         coalesce(({_HOUR.format(c="SCHEDULED_ARRIVAL")})::varchar, '-') as ARRIVAL_HOUR,
         case when isnan(DISTANCE) or DISTANCE < 0 or DISTANCE is null then '-' else least(floor(DISTANCE / 500), 4)::varchar end as DISTANCE_BUCKET
  from e),
v as (unpivot features on columns(* exclude (YEAR, MONTH)) into name FEATURE value VALUE),
months as (select distinct YEAR, MONTH from v),
sides as (
  select m.YEAR, m.MONTH, v.FEATURE, v.VALUE,
         (count(*) filter (where v.YEAR = m.YEAR and v.MONTH = m.MONTH))::double as now_n,
         (count(*) filter (where (v.YEAR, v.MONTH) < (m.YEAR, m.MONTH)))::double as before_n
  from months m join v on (v.YEAR, v.MONTH) <= (m.YEAR, m.MONTH) group by all),
shares as (select *, sum(now_n) over s as flights, sum(before_n) over s as earlier from sides window s as (partition by YEAR, MONTH, FEATURE))
select YEAR, MONTH, FEATURE, any_value(flights)::bigint as FLIGHTS,
       (coalesce(sum(now_n) filter (where before_n = 0), 0) / any_value(flights))::double as NEW_SHARE,
       (sum(abs(now_n / flights - before_n / earlier)) / 2)::double as DRIFT
from shares where earlier > 0 group by YEAR, MONTH, FEATURE"""
