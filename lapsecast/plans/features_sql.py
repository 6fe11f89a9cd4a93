"""DuckDB SQL for the results of :mod:`lapsecast.plans.features`."""

from lapsecast.operators.features import ATTRIBUTES
from lapsecast.plans.assembly_sql import CLEAN_JOINED_TABLE
from lapsecast.plans.common_sql import POINT_TRACTS, with_ctes
from lapsecast.plans.panel_sql import (
    FLAGS_PER_SET,
    LABELS_PER_SET,
    LOCATIONS_PER_SET,
    OBSERVED_RECORDS_AS_SET,
    cumulative_sets_sql,
)

_ATTRIBUTE_COLUMNS = ", ".join(ATTRIBUTES)


def _features_sql(records_sql: str, panel_sql: str = LABELS_PER_SET) -> str:
    return with_ctes(
        f"""
        SELECT set_id, account_number, site_number, panel_year, not_renewed_2yrs, num_sites,
            count(geoid_2010) FILTER (not_renewed_2yrs = 1) OVER (PARTITION BY set_id, geoid_2010, panel_year)
                AS num_not_renewed_geo,
            COLUMNS('^has_'),
            list_filter(['city=' || city, 'state_code=' || state_code, 'which_ssa=' || which_ssa],
                lambda dummy: dummy IS NOT NULL) AS dummies,
            {_ATTRIBUTE_COLUMNS}
        FROM panel LEFT JOIN places USING (set_id, account_number, site_number)
        LEFT JOIN flags USING (set_id, account_number, site_number)
        LEFT JOIN last_year USING (set_id, account_number, site_number, panel_year)""",
        used=records_sql,
        panel=panel_sql,
        places=f"FROM ({LOCATIONS_PER_SET}) LEFT JOIN ({POINT_TRACTS}) USING (latitude, longitude)",
        flags=FLAGS_PER_SET,
        last_year=f"""
        SELECT DISTINCT set_id, account_number, site_number, issue_year + 1 AS panel_year, {_ATTRIBUTE_COLUMNS}
        FROM ({CLEAN_JOINED_TABLE}) JOIN (SELECT set_id, license_id FROM used) USING (license_id)""",
    )


BUSINESS_YEAR_FEATURES = (
    f"SELECT * EXCLUDE (set_id) FROM ({_features_sql(OBSERVED_RECORDS_AS_SET)})"
)

SPLIT_FEATURE_SETS = with_ctes(
    f"""
    SELECT * EXCLUDE (set_id), has_food IS NOT NULL AND {" + ".join(ATTRIBUTES)} IS NOT NULL AS is_complete
    FROM (FROM train UNION ALL FROM test)""",
    features=_features_sql(cumulative_sets_sql(*range(2010, 2018))),
    train="SELECT set_id - 2009 AS split_index, 'train' AS set_role, * FROM features WHERE set_id <= 2015",
    vocabulary="SELECT split_index, list_distinct(flatten(list(dummies))) AS seen FROM train GROUP BY 1",
    last_years="""
    SELECT set_id - 2011 AS split_index, 'test' AS set_role, * FROM features WHERE set_id >= 2012
    QUALIFY panel_year = max(panel_year) OVER (PARTITION BY set_id)""",
    test="""
    SELECT * EXCLUDE (seen) REPLACE (list_filter(dummies, lambda dummy: list_contains(seen, dummy)) AS dummies)
    FROM last_years LEFT JOIN vocabulary USING (split_index)""",
)

_ACTIVE_BUSINESSES_2018 = """
SELECT set_id, account_number, site_number, 2018 AS panel_year, 0 AS not_renewed_2yrs,
    count(*) OVER (PARTITION BY account_number) AS num_sites
FROM used GROUP BY 1, 2, 3 HAVING max(issue_year) >= 2017 AND count(term_end) > 0"""

SCORING_FEATURES = with_ctes(
    """
    SELECT * EXCLUDE (set_id, not_renewed_2yrs, seen)
        REPLACE (list_filter(dummies, lambda dummy: list_contains(seen, dummy)) AS dummies)
    FROM (SELECT *, (SELECT list_distinct(flatten(list(dummies))) FROM train) AS seen FROM features)""",
    features=_features_sql(OBSERVED_RECORDS_AS_SET, _ACTIVE_BUSINESSES_2018),
    train=_features_sql(cumulative_sets_sql(2010)),
)

BALANCED_DUMMIES = with_ctes(
    """
    SELECT if(set_id = 2015, 'train', 'test') AS set_role, account_number, site_number, panel_year,
        (len(cities) + len(states) + len(areas))::INT AS width,
        list_filter([
            list_position(cities, city) - 1,
            list_position(states, state_code) - 1 + len(cities),
            list_position(areas, which_ssa) - 1 + len(cities) + len(states)
        ], lambda place: place IS NOT NULL)::INT[] AS hot
    FROM (SELECT *, unnest(lists) FROM (SELECT *, (SELECT vocabulary FROM vocabulary) AS lists FROM panel))
    QUALIFY set_id = 2015 OR panel_year = max(panel_year) OVER (PARTITION BY set_id)""",
    used=cumulative_sets_sql(2015, 2017),
    panel=f"FROM ({LABELS_PER_SET}) LEFT JOIN ({LOCATIONS_PER_SET}) USING (set_id, account_number, site_number)",
    vocabulary="""
    SELECT list_sort(list_distinct(coalesce(list(city), []))) AS cities,
        list_sort(list_distinct(coalesce(list(state_code), []))) AS states,
        list_sort(list_distinct(coalesce(list(which_ssa), []))) AS areas
    FROM panel WHERE set_id = 2015""",
)
