import pytest

from kegline.plans import archive

from tests.conftest import assert_same_rows, duck

CASES = [
    ("country_spelling_variants", archive.COUNTRY_SPELLING_VARIANTS_SQL),
    ("state_cleaning_loss", archive.STATE_CLEANING_LOSS_SQL),
    ("coordinate_quarantine", archive.COORDINATE_QUARANTINE_SQL),
    ("daily_count_trend", archive.DAILY_COUNT_TREND_SQL),
    ("daily_count_anomalies", archive.DAILY_COUNT_ANOMALIES_SQL),
    ("late_fetch_report", archive.LATE_FETCH_REPORT_SQL),
    ("count_rows_per_day", archive.COUNT_ROWS_PER_DAY_SQL),
    ("null_key_rows", archive.NULL_KEY_ROWS_SQL),
    ("clean_location_keys_report", archive.CLEAN_LOCATION_KEYS_SQL),
    ("conform_directory_schema", archive.CONFORM_DIRECTORY_SCHEMA_SQL),
    ("select_snapshot_day", archive.SELECT_SNAPSHOT_DAY_SQL),
    ("location_dimension", archive.LOCATION_DIMENSION_SQL),
    ("dedupe_day_records", archive.DEDUPE_DAY_RECORDS_SQL),
    ("repeated_id_conflicts", archive.REPEATED_ID_CONFLICTS_SQL),
    ("validate_and_quarantine_records", archive.VALIDATE_AND_QUARANTINE_RECORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root01, name, sql):
    assert_same_rows(getattr(archive, name)(spark, root01), sql, root01)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_root, name, sql):
    assert_same_rows(getattr(archive, name)(spark, odd_root), sql, odd_root)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_error(spark, sf):
    from tests.conftest import data_root

    root01 = data_root(sf)
    got = {(r[0], r[1]): (r[2], r[3]) for r in archive.approx_distinct_ids_per_day(spark, root01).collect()}
    _, exp = duck(
        root01,
        "SELECT ingest_date, nullif(trim(coalesce(country,''),' '),''), count(*), count(DISTINCT id) "
        "FROM brewery_records GROUP BY ALL",
    )
    assert len(got) == len(exp)
    for d, c, rows, ids in exp:
        g_rows, g_ids = got[(d, c)]
        assert g_rows == rows
        assert g_ids <= rows
        assert abs(g_ids - ids) <= (2 if ids < 40 else 0.05 * ids)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_top_cities(spark, sf):
    from tests.conftest import data_root

    root01 = data_root(sf)
    got = archive.approx_top_cities(spark, root01).collect()
    _, exp = duck(root01, "SELECT country, city, count(*) AS n FROM brewery_records GROUP BY ALL ORDER BY n DESC")
    n_total = sum(r[2] for r in exp)
    true = {(r[0], r[1]): r[2] for r in exp}
    assert len(got) == min(20, len(exp))
    assert len({(r[0], r[1]) for r in got}) == len(got)
    for r in got:
        assert abs(true[(r[0], r[1])] - r[2]) <= 0.001 * n_total
    twentieth = exp[min(19, len(exp) - 1)][2]
    must = {k for k, v in true.items() if v > twentieth + 0.002 * n_total}
    assert must <= {(r[0], r[1]) for r in got}
