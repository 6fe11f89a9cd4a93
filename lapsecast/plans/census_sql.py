"""DuckDB SQL equivalents of the queries in :mod:`lapsecast.plans.census`."""

from lapsecast.functions.census import variable_range
from lapsecast.plans.common_sql import format_per_column, with_ctes


def _sum_sql(*variables: str) -> str:
    cast_template = (
        r"CASE WHEN regexp_full_match({0}, '[0-9]+(\.[0-9]+)?') THEN {0}::DOUBLE END"
    )
    return "(" + format_per_column(cast_template, variables, " + ") + ")"


_GEOID = format_per_column(
    "nullif(regexp_extract(geo_index, '{0}:([0-9]+)', 1), '')",
    ["state", "county", "tract"],
    " || ",
)

EXTRACT_SURVEY_SHEETS = with_ctes(
    "SELECT geoid, share_ba, a35to64_share FROM education JOIN age USING (geoid)",
    tracts="SELECT *, geo_id2 AS geoid FROM survey_sheets WHERE regexp_full_match(geo_id2, '[0-9]{11}')",
    education=f"""
    SELECT geoid, max{_sum_sql("hc01_est_vc12")} AS share_ba FROM tracts WHERE sheet = 'education' GROUP BY 1""",
    age=f"""
    SELECT geoid, max{_sum_sql(*variable_range("hc01_est_vc{}", 11, 15))} AS a35to64_share
    FROM tracts WHERE sheet = 'age' GROUP BY 1""",
)

DEMOGRAPHICS = with_ctes(
    """
    SELECT geoid, year_range, max(total_pop) AS total_pop, max(medhhinc) AS medhhinc,
        max(share_ba) AS share_ba, max(a35to64_share) AS a35to64_share
    FROM (SELECT * FROM detail FULL JOIN shares USING (geoid, year_range) UNION ALL BY NAME SELECT * FROM decennial)
    WHERE geoid IS NOT NULL GROUP BY ALL""",
    detail=f"""
    SELECT {_GEOID} AS geoid, year_range, {_sum_sql("b01001_001e")} AS total_pop, {_sum_sql("b19013_001e")} AS medhhinc
    FROM survey_detail WHERE year_range IN ('2005-09', '2010-14', '2013-17')""",
    shares=f"""
    SELECT {_GEOID} AS geoid, year_range, {_sum_sql("s1501_c02_015e")} AS share_ba,
        CASE year_range WHEN '2010-14' THEN {_sum_sql(*variable_range("s0101_c01_{:03}e", 9, 14))}
            ELSE {_sum_sql(*variable_range("s0101_c02_{:03}e", 9, 14))} END AS a35to64_share
    FROM survey_subject WHERE year_range IN ('2010-14', '2013-17')
    UNION ALL BY NAME SELECT *, '2005-09' AS year_range FROM ({EXTRACT_SURVEY_SHEETS})""",
    decennial=f"""
    SELECT {_GEOID} AS geoid, '2002-04' AS year_range,
        {_sum_sql("p008001")} AS total_pop, {_sum_sql("p053001")} AS medhhinc,
        100 * {_sum_sql("p037015", "p037032")} / nullif({_sum_sql("p037001")}, 0) AS share_ba,
        100 * {_sum_sql(*variable_range("p008{:03}", 28, 34), *variable_range("p008{:03}", 67, 73))}
            / nullif({_sum_sql("p008001")}, 0) AS a35to64_share
    FROM census_2000""",
)

ANNUAL_MACRO_SERIES = """
SELECT time_period AS calendar_year, (count(*) FILTER (isfinite(u3_rate)))::INT AS months,
    avg(u3_rate) FILTER (isfinite(u3_rate)) AS u3_ann_avg, max(data_value) FILTER (isfinite(data_value)) AS metro_gdp
FROM unemployment JOIN metro_output ON year(month_start) = time_period GROUP BY 1"""
