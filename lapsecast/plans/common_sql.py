"""DuckDB SQL helpers and queries shared by several jobs."""

from lapsecast.sources.schemas import LICENSE_DATE_COLUMNS, SAVED_FEATURE_COLUMNS


def with_ctes(query: str, **ctes: str) -> str:
    """Wrap a query in a WITH clause that defines one CTE per keyword argument."""
    definitions = ", ".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {definitions} SELECT * FROM ({query})"


def format_per_column(
    template: str, columns=SAVED_FEATURE_COLUMNS, separator: str = ", "
) -> str:
    """Format the template with each column name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(column) for column in columns)


def parse_date_sql(column: str) -> str:
    """Return a SQL expression that parses a month/day/year string to a date, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '[0-9][0-9]?/[0-9][0-9]?/(19|20)?[0-9][0-9]')
        THEN try_strptime(regexp_replace({column}, '/([0-9][0-9])$', '/20\1'), '%m/%d/%Y')::DATE END"""


def histogram_sql(values_sql: str, bins: int) -> str:
    """Return SQL for an equal-width histogram of a query's ``x`` values per ``column_name``."""
    return with_ctes(
        f"""
        SELECT column_name, bin_index, lo + bin_index * (hi - lo) / {bins} AS bin_start,
            (hi - lo) / {bins} AS bin_width,
            count(*) FILTER (least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1}) = bin_index) AS value_count
        FROM (SELECT *, unnest(range({bins}))::INT AS bin_index FROM ranges) JOIN numbers USING (column_name)
        GROUP BY ALL""",
        numbers=values_sql,
        ranges="""
        SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM numbers GROUP BY 1""",
    )


_PARSED_DATE_COLUMNS = ", ".join(
    f"{parse_date_sql(column)} AS {alias}"
    for column, alias in LICENSE_DATE_COLUMNS.items()
)

LICENSE_RECORDS = rf"""
SELECT *, year(issued)::INT AS issue_year
FROM (
    SELECT * REPLACE (regexp_replace(zip_code, '\.0$', '') AS zip_code), {_PARSED_DATE_COLUMNS},
        coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS located,
        coalesce(application_type = 'RENEW' AND license_status = 'AAI', false) AS granted_renewal
    FROM (SELECT DISTINCT * FROM licenses)
)"""

OBSERVED_RECORDS = (
    f"SELECT * FROM ({LICENSE_RECORDS}) WHERE issued <= DATE '2018-12-31'"
)

TRACTS = """
SELECT feature_id, vintage, tract_code, state_fips || county_fips || tract_code AS geoid,
    CASE geometry ->> 'type'
        WHEN 'Polygon' THEN try_cast('[' || (geometry -> 'coordinates') || ']' AS DOUBLE[][][][])
        WHEN 'MultiPolygon' THEN try_cast((geometry -> 'coordinates')::TEXT AS DOUBLE[][][][])
    END AS polygons
FROM (SELECT *, try_cast(geometry_json AS JSON) AS geometry FROM tract_shapes)"""

LAND_TRACTS = f"SELECT DISTINCT geoid FROM ({TRACTS}) WHERE vintage = 2010 AND tract_code <> '990000'"

# Point-in-polygon by ray casting: test each point against every edge at its latitude, counting crossings to the east.
POINT_TRACTS = with_ctes(
    """
    SELECT latitude, longitude,
        min(geoid) FILTER (vintage = 2000) AS geoid_2000, min(geoid) FILTER (vintage = 2010) AS geoid_2010
    FROM (SELECT * EXCLUDE (ring), max(ring) AS innermost FROM enclosing GROUP BY ALL)
    WHERE innermost = 1 GROUP BY ALL""",
    pieces=f"SELECT *, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS piece FROM ({TRACTS})",
    rings="SELECT *, unnest(rings) AS corners, generate_subscripts(rings, 1) AS ring FROM pieces",
    edges="""
    SELECT feature_id, vintage, geoid, piece, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT *, unnest(corners[:-2]) AS a, unnest(corners[2:]) AS b FROM rings)""",
    points="SELECT DISTINCT latitude, longitude FROM licenses WHERE abs(latitude) <= 90 AND abs(longitude) <= 180",
    enclosing="""
    SELECT latitude, longitude, feature_id, vintage, geoid, piece, ring
    FROM points JOIN edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
    GROUP BY ALL HAVING count(*) % 2 = 1""",
)

FEATURE_VALUES = format_per_column(
    "SELECT row_id, '{0}' AS column_name, {0} AS x FROM saved_features WHERE isfinite({0})",
    separator=" UNION ALL ",
)
FINITE_FEATURES = f"SELECT * REPLACE ({format_per_column('CASE WHEN isfinite({0}) THEN {0} END AS {0}')}) FROM saved_features"
COMPLETE_FEATURES = f"""
SELECT * FROM saved_features WHERE not_renewed_2yrs IN (0, 1) AND {format_per_column("isfinite({0})", separator=" AND ")}"""
