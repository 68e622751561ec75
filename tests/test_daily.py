"""End-to-end tests for the daily job, from CSV to backup: output, failure handling and recovery."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline import cli
from shelfline.jobs import verdicts
from shelfline.jobs.daily import (
    CHECK_FAILED,
    LOAD_FAILED,
    OK,
    SKIPPED,
    open_storage,
    run_day,
)
from shelfline.jobs.dimension import WITHHELD_VERSIONS_TABLE
from shelfline.jobs.ingest import REJECTED_TABLE, write_daily_extracts, read_extract
from shelfline.jobs.views import register_views
from shelfline.plans import daily as daily_plans
from shelfline.plans import rules_sql as rules
from shelfline.products.model import (
    DIMENSION_TABLE,
    FEED_COLUMNS,
    GATE,
    MAIN_TABLES,
    RAW_TABLE,
    SNAPSHOT_TABLE,
    run_time,
)
from shelfline.sources.folders import Folder
from tests.support.compare import assert_same_rows, to_multiset, connect_duckdb
from tests.support.tables import (
    T0,
    T1,
    T2,
    T3,
    feed_record,
    make_df,
    raw_row,
    write_tables,
)

DAY_1, DAY_2, DAY_3 = (date(2024, 6, day) for day in (1, 2, 3))


def build_findings_sql(day):
    """Map each step of a strict-mode run, in execution order, to the SQL for its expected log rows."""
    records = f"product_feed WHERE feed_date = '{day}'"
    counts = {
        "records": "count(*)",
        "duplicate_ids": f"count(*) - count(DISTINCT [{rules.cast_column_sql('product_id')}])",
        **{
            f"null.{name}": f"count(*) FILTER (coalesce({name}, '') IN {rules.NULL_MARKERS})"
            for name in FEED_COLUMNS
        },
    }

    def build_check_sql(item, violations):
        return f"SELECT '{item}', count(*), if(count(*) > 0, 'FAIL', 'PASS') FROM {violations}"

    return {
        "extract": " UNION ALL ".join(
            f"SELECT '{item}', {n}, 'PASS' FROM {records}" for item, n in counts.items()
        ),
        "load": build_check_sql("untypable", "raw WHERE untypable"),
        "stage": build_check_sql(
            "too_large", f"raw WHERE ({rules.REJECT_REASON}) = 'price_too_large'"
        ),
        "dimension": build_check_sql(
            "withheld",
            f"{rules.classify_load_sql('dim', 'load')} WHERE (is_new OR is_changed) AND collides",
        ),
        "test": f"FROM {rules.check_suite_sql('raw', 'new_dim')}",
        "gate": f"SELECT check_name, observed, status FROM {rules.gate('new_dim')}",
    }


def run_days_in_sql(data_dir, screen, feed="product_feed"):
    """Replay a feed day by day in DuckDB.

    Return the run log (one row per day), the findings, and a connection with the `dim` and `snap` tables.
    """
    db = connect_duckdb(data_dir)

    def fetch_one(sql):
        return next(iter(db.sql(sql).fetchall()), None)

    db.sql("CREATE TABLE records AS FROM " + rules.validate_feed_sql(feed))
    empty_sql = f"(FROM {rules.staged('records')} LIMIT 0)"
    db.sql(f"CREATE TABLE dim AS FROM {rules.versions_sql(empty_sql, 'created_at')}")
    timestamp_cols = (
        "updated_at AS scd_updated_at, updated_at AS valid_from, updated_at AS valid_to"
    )
    db.sql(
        f"CREATE TABLE snap AS SELECT {rules.SNAPSHOT_COLUMNS}, '' AS scd_id, {timestamp_cols} FROM {empty_sql}"
    )

    log, findings = [], []
    for day, n_records in db.sql(
        "SELECT feed_date, count(*) FROM records GROUP BY 1 ORDER BY 1"
    ).fetchall():
        db.sql(
            f"CREATE OR REPLACE TABLE raw AS FROM records WHERE feed_date = '{day}' AND (fault IS NULL OR {not screen})"
        )
        db.sql(
            f"CREATE OR REPLACE TABLE load AS FROM {rules.latest_records_sql('raw')}"
        )
        if fetch_one("SELECT count(*) FROM dim") == (0,):
            new_dim = rules.versions_sql(
                "load" if screen else rules.staged("raw"), "created_at"
            )
        else:
            new_dim = rules.apply_dimension_load_sql(
                "dim", "load", condition="is_later" if screen else "true"
            )
        db.sql(f"CREATE OR REPLACE TABLE new_dim AS FROM {new_dim}")
        status = OK
        for step, sql in () if screen else build_findings_sql(day).items():
            rows = db.sql(sql).fetchall()
            findings += [(day, step, *row) for row in rows]
            if {"FAIL", "ERROR"} & {row[-1] for row in rows}:
                status = LOAD_FAILED if step == "load" else CHECK_FAILED
                break
        if status == OK:
            db.sql("CREATE OR REPLACE TABLE dim AS FROM new_dim")
            db.sql(
                "CREATE OR REPLACE TABLE snap AS FROM "
                + rules.apply_snapshot_load_sql(
                    "snap", "load", f"TIMESTAMP '{run_time(day)}'"
                )
            )
        dim_counts = fetch_one("SELECT count(*), count(*) FILTER (is_current) FROM dim")
        snap_counts = fetch_one(
            "SELECT count(*), count(*) FILTER (valid_to IS NULL) FROM snap"
        )
        log.append(
            (
                day,
                n_records,
                status,
                *dim_counts,
                *snap_counts,
                f"{day:%Y%m%d}" if status == OK else None,
            )
        )
    return log, findings, db


def fetch_histories(db):
    columns = f"{rules.SNAPSHOT_COLUMNS}, valid_from, valid_to"
    sql = f"SELECT 'dim', surrogate_key, {columns} FROM dim UNION ALL SELECT 'snapshot', scd_id, {columns} FROM snap"
    return db.sql(sql).fetchall()


class DailyRunHarness:
    """Set up a feed folder and a storage location for running the daily job on test records."""

    def __init__(self, spark, folder, records):
        self.spark = spark
        self.feed = str(folder / "feed")
        self.location = str(folder / "shop")
        write_daily_extracts(
            make_df(spark, "product_feed", records), Folder(spark, self.feed)
        )
        self.database, self.backups, self.logs = open_storage(spark, self.location)

    def run(self, day, **options):
        return run_day(self.spark, self.feed, self.location, day, **options)


def test_run_log_matches_reference_sql(spark, sample_dir):
    expected, _, _ = run_days_in_sql(sample_dir, screen=False)
    assert {row[2] for row in expected} == {OK, CHECK_FAILED, LOAD_FAILED}
    assert_same_rows(daily_plans.daily_run(spark, sample_dir), expected)


def test_history_after_restarts_and_reruns_matches_uninterrupted_runs(
    spark, sample_dir
):
    *_, db = run_days_in_sql(sample_dir, screen=False)
    assert_same_rows(
        daily_plans.daily_run_restart(spark, sample_dir), fetch_histories(db)
    )


def test_logs_findings_for_each_step_up_to_first_failure(spark, data_dir):
    _, findings, _ = run_days_in_sql(data_dir, screen=False)
    assert_same_rows(daily_plans.daily_run_log(spark, data_dir), findings)


def test_reprice_rerun_histories_match_reference_sql(spark, data_dir):
    base_feed = f"(SELECT DATE '2024-03-12' AS feed_date, COLUMNS({list(FEED_COLUMNS)})::VARCHAR FROM raw_products)"
    feed = f"""(
        WITH counted AS (
            FROM reprice_requests WHERE factor BETWEEN 1.10 AND 1.30
            QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY requested_at DESC, request_id DESC) = 1),
        typed AS (
            SELECT *, CASE WHEN ({rules.REJECT_REASON}) IS NULL THEN {rules.ROUNDED_PRICE} END AS cents
            FROM {rules.cast_feed_sql(base_feed)} WHERE NOT untypable),
        edited AS (
            SELECT t.* REPLACE (
                if(retitle, 'Updated - ' || title, title) AS title, coalesce(requested_at, updated_at) AS updated_at,
                coalesce(round(cents * factor, 2)::VARCHAR, price::VARCHAR) AS price)
            FROM typed t LEFT JOIN counted r ON r.product_id = t.product_id AND round(cents * factor, 2) < 100000000)
        FROM {base_feed} UNION ALL SELECT DATE '2024-03-13', COLUMNS({list(FEED_COLUMNS)})::VARCHAR FROM edited)"""
    *_, db = run_days_in_sql(data_dir, screen=True, feed=feed)
    assert_same_rows(daily_plans.reprice_rerun(spark, data_dir), fetch_histories(db))


def test_screened_dimension_matches_reference_sql(spark, awkward_dir):
    *_, db = run_days_in_sql(awkward_dir, screen=True)
    assert_same_rows(
        daily_plans.daily_run_screened(spark, awkward_dir),
        db.sql("FROM dim").fetchall(),
    )


def test_history_is_empty_if_no_run_succeeds(spark, tmp_path):
    data_dir = write_tables(tmp_path, product_feed=[feed_record(DAY_1, price="abc")])
    assert daily_plans.daily_run_restart(spark, data_dir).isEmpty()


FAILING_DAYS = {
    date(2024, 7, 1): ([{"price": "$1"}], LOAD_FAILED, "fits no type"),
    date(2024, 7, 2): ([{"price": 1e8}], CHECK_FAILED, "too large"),
    date(2024, 7, 3): ([{"price": 11, "updated_at": T0}], CHECK_FAILED, "same instant"),
    date(2024, 7, 4): ([{}, {}], CHECK_FAILED, "staged.unique.product_id"),
    date(2024, 7, 5): ([], LOAD_FAILED, "no CSV file"),
    date(2024, 5, 1): ([{}], LOAD_FAILED, "already hold"),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a harness with one successful run and unprocessed feeds for the failure cases.

    The fixture is shared across the module, so tests must not modify its state.
    """
    invalid = [
        feed_record(day, **values)
        for day, (records, _, _) in FAILING_DAYS.items()
        for values in records
    ]
    valid = [feed_record(DAY_1), feed_record(DAY_2, price=11, updated_at=T2)]
    shop = DailyRunHarness(spark, tmp_path_factory.mktemp("shop"), valid + invalid)
    assert shop.run(DAY_1).status == OK
    return shop


@pytest.mark.parametrize("day", FAILING_DAYS)
def test_failed_run_publishes_nothing_and_leaves_no_orphan_files(shop, day):
    _, status, error_message = FAILING_DAYS[day]
    result = shop.run(day)
    assert (result.status, result.backup_name) == (
        status,
        None,
    ) and error_message in result.problem
    assert shop.database.state().version == 1
    assert shop.backups.names() == ["20240601"]
    assert shop.database.unused_folders() == []


def test_writes_are_not_visible_until_quality_gate_passes(shop, monkeypatch):
    counts = {}
    monkeypatch.setattr(verdicts, "GATE", replace(GATE, required=("valid_to",)))
    result = shop.run(
        DAY_2,
        after_step=lambda step: counts.update(
            {step: shop.database.read(DIMENSION_TABLE).count()}
        ),
    )
    assert counts == {"load": 1, "dimension": 1, "tests": 1, "snapshot": 1}
    assert result.status == CHECK_FAILED and shop.backups.names() == ["20240601"]


def test_backup_contains_all_main_tables(shop):
    backup = shop.backups.read(DAY_1)
    for table in MAIN_TABLES:
        assert_same_rows(backup[table], shop.database.read(table))


def test_published_tables_can_be_queried_in_sql(shop):
    register_views(shop.database)
    prices_df = shop.spark.sql(
        "SELECT s.price, d.price FROM staged_products s JOIN core_dim_products d USING (product_id)"
    )
    assert_same_rows(prices_df, [(10, 10)])


def test_cli_exit_code_reports_success_or_failure(shop, tmp_path):
    assert cli.main(["check", "--location", shop.location]) == 0
    assert (
        cli.main(
            [
                "daily",
                "--location",
                shop.location,
                "--feed",
                shop.feed,
                "--date",
                "2024-07-01",
            ]
        )
        == 1
    )
    assert (
        cli.main(["restore", "--location", shop.location, "--date", "2020-01-01"]) == 1
    )
    assert (
        cli.main(
            [
                "copy",
                "--location",
                shop.location,
                "--to",
                str(tmp_path),
                "--layer",
                "core",
            ]
        )
        == 0
    )
    assert open_storage(shop.spark, str(tmp_path)).database.state().names() == [
        DIMENSION_TABLE
    ]


def test_cli_extracts_landing_files_for_daily_job(spark, tmp_path):
    partition_dir = tmp_path / "landing" / f"feed_date={DAY_1}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_text(
        ",".join([*FEED_COLUMNS[1:], "index"]) + "\nu" + "," * 15 + "7"
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("landing", "feed", "location")
    ]
    assert [cli.main(["extract", *path_args, f"--date={DAY_1}"]) for _ in range(2)] == [
        0,
        1,
    ]
    assert_same_rows(
        read_extract(spark, str(tmp_path / "feed"), DAY_1).select("row_index", "url"),
        [("7", "u")],
    )


def test_cli_runs_dimension_maintenance_commands(spark, tmp_path, capsys):
    loads = [raw_row(price=ts.month, updated_at=ts, loaded_at=ts) for ts in (T1, T2)]
    archive_path = (
        write_tables(tmp_path / "data", raw_loads=loads) + "/raw_loads.parquet"
    )
    for command in (
        ["catch-up", f"--loads={archive_path}"],
        ["roll-back", f"--to={T1}"],
        ["repair"],
        ["unused"],
    ):
        assert cli.main([*command, f"--location={tmp_path}"]) == 0
    dim_df = open_storage(spark, str(tmp_path)).database.read(DIMENSION_TABLE)
    assert_same_rows(dim_df.select("valid_from", "valid_to"), [(T0, None)])
    assert DIMENSION_TABLE in capsys.readouterr().out


def test_screening_quarantines_once_and_skips_days_without_valid_records(
    spark, tmp_path
):
    backdated = {"price": 12, "updated_at": T0}
    shop = DailyRunHarness(
        spark,
        tmp_path,
        [
            feed_record(DAY_1, 1, created_at=T1),
            feed_record(DAY_2, 1, **backdated),
            feed_record(DAY_2, 2, updated_at=T2),
            feed_record(DAY_2, 2, updated_at=T3, price=20),
            feed_record(DAY_3, 1, currency="JPY"),
        ],
    )
    assert [
        shop.run(day, screen=True).status for day in (DAY_1, DAY_2, DAY_2, DAY_3)
    ] == [OK, OK, OK, SKIPPED]

    state = shop.database.state()
    assert_same_rows(
        state.read(DIMENSION_TABLE).select("product_id", "price"),
        [(1, Decimal(10)), (2, Decimal(20))],
    )
    assert_same_rows(
        state.read(REJECTED_TABLE).select("product_id", "verdict"),
        [("2", "superseded"), ("1", "bad_currency")],
    )
    assert_same_rows(
        state.read(WITHHELD_VERSIONS_TABLE).select("product_id", "reason"),
        [(1, "not_later")],
    )
    assert state.read(RAW_TABLE).count() == 2
    assert shop.backups.names() == ["20240601", "20240602"]


@pytest.mark.parametrize(
    "moment",
    [datetime(2024, 6, 1), datetime(2020, 1, 1)],
    ids=["both days", "everything"],
)
def test_rerun_after_rollback_reproduces_original_history(spark, tmp_path, moment):
    updates = {"price": 11, "updated_at": datetime(2024, 6, 2, 8)}
    shop = DailyRunHarness(
        spark,
        tmp_path,
        [
            feed_record(DAY_1),
            feed_record(DAY_2, **updates),
            feed_record(DAY_2, 2, **updates),
        ],
    )

    def run_both_days():
        assert [shop.run(day).status for day in (DAY_1, DAY_2)] == [OK, OK]
        readers = (
            shop.database.read,
            shop.backups.read(DAY_1).get,
            shop.backups.read(DAY_2).get,
        )
        return [
            to_multiset(read(table))
            for read in readers
            for table in (DIMENSION_TABLE, SNAPSHOT_TABLE)
        ]

    baseline = run_both_days()
    assert cli.main(["roll-back", f"--location={shop.location}", f"--to={moment}"]) == 0
    assert "snapshot has passed" in shop.run(date(2024, 5, 31)).problem
    assert run_both_days() == baseline


def test_repricing_closes_one_version_per_repriced_product_in_each_history_table(
    spark, tmp_path, capsys
):
    shop = DailyRunHarness(
        spark, tmp_path, [feed_record(DAY_1, i, title=" Oak ") for i in range(100)]
    )
    price_increase = {
        "factor": Decimal("1.2345"),
        "retitle": True,
        "requested_at": datetime(2024, 6, 2),
    }
    requests = [
        {"request_id": i, "product_id": 5 * i, **price_increase} for i in range(20)
    ]
    path = (
        write_tables(tmp_path / "data", reprice_requests=requests)
        + "/reprice_requests.parquet"
    )
    command = [
        "reprice",
        f"--feed={shop.feed}",
        f"--date={DAY_1}",
        f"--requests={path}",
        f"--as-date={DAY_2}",
    ]
    assert [cli.main(command) for _ in range(2)] == [0, 1]
    assert capsys.readouterr().out.strip() == f"file:{shop.feed}/feed_date={DAY_2}"

    assert [shop.run(day).status for day in (DAY_1, DAY_2)] == [OK, OK]
    expected = [
        ("Oak", 10, True, 80),
        ("Oak", 10, False, 20),
        ("Updated -  Oak", Decimal("12.35"), True, 20),
    ]
    for table in (DIMENSION_TABLE, SNAPSHOT_TABLE):
        assert_same_rows(
            shop.database.read(table)
            .groupBy("title", "price", F.isnull("valid_to"))
            .count(),
            expected,
        )

    export_args = [
        "export",
        f"--location={shop.location}",
        f"--table={DIMENSION_TABLE}",
        f"--to={tmp_path / 'out'}",
    ]
    assert [cli.main(export_args) for _ in range(2)] == [0, 1]
    assert spark.read.csv(capsys.readouterr().out.strip(), header=True).count() == 120
