"""End-to-end job tests covering CLI commands, stored outputs, missing inputs and restarts."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt import cli
from forecourt.jobs import analyze, estimate, features, ingest, train, update
from forecourt.jobs.workspace import MAIN_STAGES, Workspace
from forecourt.models.scoring import score
from forecourt.models.selection import BOOSTING, FOREST, LINEAR
from forecourt.models.tuning import Grid
from forecourt.operators import changes
from forecourt.operators.cleaning import feature_rows, with_row_index
from forecourt.plans import exploration, inspection, tables, updating
from forecourt.sources.csv import write_csv
from forecourt.sources.incremental import KeyedTable
from forecourt.sources.versions import MissingInput
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.odd_tables import HEADER

SMALL_TREES = {FOREST: {"trees": 10}, BOOSTING: {"rounds": 5}}


def checksums(folder: str) -> dict[str, str]:
    return {
        file.name: hashlib.sha256(file.read_bytes()).hexdigest()
        for file in Path(folder).iterdir()
    }


def run_command(workspace: Workspace, *args: str) -> int:
    flags = (
        f"--{name}={path}"
        for name, path in workspace.sources.items()
        if name != "deliveries"
    )
    return cli.main(
        [*args, *flags, "--workspace", workspace.root, "--show=0"], workspace.spark
    )


def versions(workspace: Workspace) -> dict[str, str]:
    return {stage: workspace.output(stage).version for stage in MAIN_STAGES}


@pytest.fixture(scope="module")
def finished(spark, odd_dir) -> Workspace:
    """Return the workspace of a full run that was interrupted during training and restarted."""
    workspace = tables.new_workspace(spark, odd_dir)
    input_checksums = checksums(odd_dir)

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(train, "save_model", interrupt)
        workspace.run_all(options={"train": {"models": [LINEAR]}})
    with pytest.raises(MissingInput, match="Run 'train' first"):
        workspace.run("analyze")
    workspace.run_all(options={"train": {"settings": SMALL_TREES}})
    assert checksums(odd_dir) == input_checksums
    return workspace


@pytest.fixture
def copy_of(spark, finished, tmp_path):
    """Return a factory that copies the finished workspace, excluding the given glob patterns."""

    def copy_workspace(*exclude: str) -> Workspace:
        source = finished.root.removeprefix("file:")
        shutil.copytree(
            source, tmp_path / "copy", ignore=shutil.ignore_patterns(*exclude)
        )
        return Workspace(spark, f"{tmp_path}/copy", **finished.sources)

    return copy_workspace


def test_restart_skips_completed_stages_and_produces_expected_counts(finished, odd_dir):
    assert versions(finished) == dict.fromkeys(MAIN_STAGES, "v000001") | {
        "train": "v000002"
    }
    model = brute_force.LeastSquares(odd_dir)
    valid = list(
        map(brute_force.is_valid, brute_force.load_imputed_requests(odd_dir).values())
    )
    label_count = sum(
        len(set(brute_force.non_null_values(model.sales, name)))
        for name in brute_force.CATEGORIES
    )
    assert dict(finished.artifact_counts().collect()) == {
        "feature_table": len(model.sales),
        "model_comparison": 3,
        "test_predictions": len(model.test),
        "feature_importance": len(model.names),
        "category_prices": label_count,
        "rejected_requests": valid.count(False),
        "price_estimates": valid.count(True),
    }


def test_comparison_flags_highest_r2_and_linear_metrics_match_reference(
    finished, odd_dir
):
    rows = {
        row.model_name: row
        for row in finished.output("train").read(train.COMPARISON).collect()
    }
    model = brute_force.LeastSquares(odd_dir)
    expected = (len(model.train), len(model.test), model.mae, model.rmse, model.r2)
    assert rows[LINEAR][1:6] == pytest.approx(expected)
    assert [row for row in rows.values() if row.is_best] == [
        max(rows.values(), key=lambda r: r.r2)
    ]


def test_rerun_replaces_outputs_and_invalidates_only_downstream_stages(copy_of):
    workspace = copy_of()
    before = versions(workspace)
    workspace.run_all(options={"train": {"settings": SMALL_TREES}})
    assert versions(workspace) == before
    forest_only = {"models": [FOREST], "settings": SMALL_TREES}
    trained = workspace.run("train", **forest_only)
    workspace.run_all(options={"train": forest_only})
    rerun = {
        stage
        for stage, version in versions(workspace).items()
        if version != before[stage]
    }
    assert rerun == {"train", "analyze", "estimate"}
    assert trained.read(train.COMPARISON).count() == 1
    assert_rows(
        workspace.output("analyze").read(analyze.IMPORTANCE),
        trained.read("feature_importance"),
    )
    assert {
        row.changed_rows for row in workspace.run("spot-check").read("cases").collect()
    } == {0}
    estimates = workspace.output("estimate").read(estimate.ESTIMATES)
    rows = score(train.saved_model(trained), estimates).collect()
    mae = train.read_test_mae(trained)
    assert rows and all(row.estimate == row.predicted_price for row in rows)
    assert all(
        row.band_high == row.estimate + mae for row in rows if row.status == "ok"
    )


def test_stage_reruns_when_options_change(copy_of):
    workspace = copy_of()
    workspace.run("train", models=[LINEAR], settings=SMALL_TREES)
    workspace.run_all(options={"train": {"settings": SMALL_TREES}})
    assert workspace.output("train").read(train.COMPARISON).count() == 3
    workspace.run("features", export=False)
    assert workspace.is_up_to_date("features", export=False)
    assert not workspace.is_up_to_date("features")


def test_inspection_reports(finished, odd_dir):
    out = finished.output("inspect")
    sales = brute_force.load(odd_dir, "listings")
    null_count = sum(value is None for sale in sales for value in sale.values())
    duplicate_count = len(sales) - len(brute_force.distinct_sales(odd_dir))
    assert_rows(out.read("totals"), [(len(sales), 9, null_count, duplicate_count)])
    assert_matches_sql(out.read("first_rows"), inspection.FIRST_SALES_SQL, odd_dir)
    assert_rows(
        out.read("owners_values"),
        zip(set(brute_force.non_null_values(sales, "owners"))),
    )
    assert out.read("repeated_examples").count() == 10


def test_cleaning_reports(finished, odd_dir):
    out = finished.output("clean")
    summary = out.read("summary").first()
    duplicates_df = out.read("repeated_rows")
    assert (
        duplicates_df.filter("row_id <> first_row_id").count() == summary.duplicate_rows
    )
    fill_values = out.read("fill_values").collect()
    assert sum(row.missing_cells for row in fill_values) == summary.missing_cells
    assert_matches_sql(out.read("value_audit"), inspection.VALUE_AUDIT_SQL, odd_dir)


@pytest.mark.parametrize(
    "chart, sql",
    [
        ("price_histogram", exploration.PRICE_HISTOGRAM_SQL),
        ("price_density", exploration.PRICE_DENSITY_SQL),
        ("scatter_points", exploration.SCATTER_SAMPLE_SQL),
        ("box_plots", exploration.BOX_STATS_SQL),
        ("correlations", exploration.CORRELATION_MATRIX_SQL),
        ("price_by_fuel", exploration.PRICE_BY_FUEL_SQL),
        (
            "extreme_listings",
            f"SELECT *, 2026-car_year FROM ({exploration.EXTREME_LISTINGS_SQL})",
        ),
    ],
    ids=lambda text: text if text.isidentifier() else "sql",
)
def test_exploration_stores_chart_data(finished, odd_dir, chart, sql):
    _, rows = run_sql(sql, odd_dir)
    assert_rows(finished.output("explore").read(chart), rows)


def test_reports_include_computed_metrics(finished):
    best = finished.output("train").read(train.COMPARISON).filter("is_best").first()
    for name in analyze.REPORTS:
        text = finished.output("analyze").read_text(name)
        assert (
            best.model_name in text
            and f"R2 {best.r2:.4f}, MAE {best.mae:.2f} lakh" in text
        )
    assert f"{best.train_rows:,} training and {best.test_rows:,} test sales" in text


@pytest.mark.parametrize("named", [analyze.LABELS_IN_REPORTS, 4])
def test_reports_account_for_every_label(copy_of, odd_dir, monkeypatch, named):
    monkeypatch.setattr(analyze, "LABELS_IN_REPORTS", named)
    counts = Counter(
        brute_force.non_null_values(brute_force.distinct_sales(odd_dir), "fuel_type")
    )
    rare_label_count = sum(count < 30 for count in counts.values())
    for text in map(copy_of().run("analyze").read_text, analyze.REPORTS):
        plain = text.replace(",", "")
        listed = [
            (1, n)
            for n in re.findall(r"- fuel_type .*: mean .* over (\d+) sales", plain)
        ]
        aggregated = re.findall(
            r"- fuel_type: (\d+) rarer labels with (\d+) sales", plain
        )
        totals = [sum(map(int, column)) for column in zip(*listed, *aggregated)]
        assert totals == [len(counts), counts.total()] and len(listed) == min(
            named, len(counts)
        )
        assert (
            f"behind {rare_label_count} of the {len(counts)} labels of fuel_type"
            in text
        )


def test_inventory_and_model_report_list_source_columns_and_outputs(copy_of, odd_dir):
    workspace = copy_of("business_insights.txt")
    sales = brute_force.distinct_sales(odd_dir)
    out = workspace.run("inventory")
    counts = {row[:2]: row.item_count for row in out.read("inventory").collect()}
    assert out.notes["missing_outputs"] == ["insight_report"]
    assert sum(n for (section, _), n in counts.items() if section == "output") == 7
    assert counts["source", "listings"] == len(brute_force.load(odd_dir, "listings"))
    assert (counts["dataset", "rows"], counts["dataset", "columns"]) == (len(sales), 10)
    assert counts["excluded", "car_name"] == len(
        set(brute_force.non_null_values(sales, "car_name"))
    )
    for name in brute_force.CATEGORIES:
        label_counts = {
            label: n for (section, label), n in counts.items() if section == name
        }
        assert label_counts == Counter(brute_force.non_null_values(sales, name))
    report = workspace.output("analyze").read_text(analyze.MODEL_REPORT)
    assert (
        workspace.sources["sales"] in report
        and "car_year is left out: car_age" in report
    )
    assert "saved_model: " in report and "MISSING" not in report


@pytest.mark.parametrize(
    "stage, missing, remedy",
    [
        ("explore", "features", "features"),
        ("train", "feature_table*", "features"),
        ("analyze", "test_predictions", "train"),
        ("analyze", "model_comparison", "train"),
        ("estimate", "model", "train"),
    ],
)
def test_missing_input_error_names_upstream_stage(copy_of, stage, missing, remedy):
    with pytest.raises(MissingInput, match=f"Run '{remedy}' first"):
        copy_of(missing).run(stage)


def test_estimates_have_labels_but_no_bands_without_model_comparison(copy_of):
    out = copy_of("model_comparison").run("estimate")
    rows = out.read(estimate.ESTIMATES).collect()
    assert rows and all(row.band_low is row.band_high is None for row in rows)
    assert all(row.price_label.endswith(("Lakh", "Crore")) for row in rows)
    assert (
        not out.read(estimate.REJECTED)
        .filter("bad_price AND negative_detail")
        .isEmpty()
    )


def test_tuning_uses_only_training_rows_and_training_applies_best_params(
    spark, copy_of
):
    workspace = copy_of()
    tuned = workspace.run("tune", grid=Grid((1, 4), (5,), (2,), (0.1, 0.5), (1, 4)))
    trials = tuned.read("trials").collect()
    train_rows = workspace.output("train").read(train.COMPARISON).first().train_rows
    assert len(trials) == 6 and {t.fit_rows + t.validation_rows for t in trials} == {
        train_rows
    }
    for name in (FOREST, BOOSTING):
        model_trials = [trial for trial in trials if trial.model_name == name]
        assert [t for t in model_trials if t.is_best] == [
            min(model_trials, key=lambda t: t.validation_rmse)
        ]
    assert run_command(workspace, "run", "--tuned") == 0
    depths = {
        name: settings["depth"] for name, settings in tuned.notes["settings"].items()
    }
    assert workspace.output("train").notes["depth_limits"] == depths
    assert (
        run_command(
            workspace, "run", "--stage", "train", "--tuned", "--forest-depth", "2"
        )
        == 0
    )
    assert workspace.output("train").notes["depth_limits"] == depths | {FOREST: 2}


def test_cli_ingests_csv_files_and_builds_feature_table(spark, tmp_path, capsys):
    # Synthetic input files, one of which has a truncated line.
    sale = "vela gt,2019,7.12,11.48,41350,Diesel,Individual,Automatic,2"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/monday.csv").write_text(f"{HEADER}\n{sale}\nvela gt,20\n")
    (tmp_path / "in/tuesday.csv").write_text(
        f"{HEADER}\n{sale}\n0075,NA,1,2,3,CNG,Dealer,Manual,1\n"
    )
    workspace = Workspace(spark, f"{tmp_path}/work")

    def run_cli(*args: str) -> int:
        return cli.main([*args, "--workspace", workspace.root], spark)

    assert run_cli("explore") == 2 and "Run 'features' first" in capsys.readouterr().err
    assert run_cli("features") == 2 and "--sales" in capsys.readouterr().err
    assert run_cli("inspect", "--sales", f"{tmp_path}/typo") == 2
    assert "typo does not exist" in capsys.readouterr().err
    assert (
        run_cli("ingest", "--deliveries", f"{tmp_path}/in") == run_cli("features") == 0
    )
    (rejected,) = ingest.read_quarantined(workspace.output("ingest")).collect()
    assert (rejected.line_text, rejected.reason) == ("vela gt,20", "bad_shape")
    assert rejected.file_path.endswith("monday.csv")
    expected = [(0, "vela gt", 7), (1, "0075", None)]
    features_df = workspace.output("features").read(features.FEATURE_TABLE)
    assert_rows(features_df.select("row_index", "car_name", "car_age"), expected)

    assert (
        run_cli("run", "--stage", "features", "--sales", f"{tmp_path}/in/tuesday.csv")
        == 0
    )
    features_df = workspace.output("features").read(features.FEATURE_TABLE)
    assert_rows(features_df.select("row_id", "car_name", "car_age"), expected)


def test_merge_is_idempotent_and_independent_of_batch_order(spark, odd_dir, tmp_path):
    sales = tables.sales(spark, odd_dir)
    feed = tables.updates(spark, odd_dir)
    target = KeyedTable(spark, str(tmp_path), ["row_id"])
    update.init_sales_table(target, sales, feed)
    early, middle, late = changes.split_into_batches(feed, 3)
    for batch in (late, early, early, middle, late):
        update.merge_updates(target, batch)
    assert_matches_sql(
        target.read().drop("last_sent_at"), updating.MERGED_SALES_SQL, odd_dir
    )


def test_incremental_feature_updates_match_full_rebuild(spark, odd_dir, copy_of):
    workspace = copy_of()
    feed = tables.updates(spark, odd_dir)
    for batch in changes.split_into_batches(feed, 2):
        assert not workspace.apply_updates(batch).isEmpty()
    assert workspace.apply_updates(feed).isEmpty()
    current = changes.current_sales(
        tables.sales(spark, odd_dir), changes.latest_updates(feed)
    )
    features_df = workspace.output("features").read(features.FEATURE_TABLE)
    assert_rows(features_df, with_row_index(feature_rows(current)))
    assert workspace.is_up_to_date("features") and not workspace.is_up_to_date("train")
    assert_rows(workspace.run("features").read(features.FEATURE_TABLE), features_df)


def test_changed_raw_file_does_not_silently_drop_merged_updates(
    spark, odd_dir, tmp_path
):
    raw_path = shutil.copy(f"{odd_dir}/listings.parquet", tmp_path)
    workspace = Workspace(spark, f"{tmp_path}/work", sales=raw_path)
    raw_count = workspace.read("sales").count()
    workspace.apply_updates(tables.updates(spark, odd_dir))
    merged_count = workspace.read("sales").count()
    os.utime(raw_path, (1, 1))
    with pytest.raises(MissingInput, match="settle"):
        workspace.run("features")
    assert run_command(workspace, "settle", "--keep", "merged") == 0
    assert workspace.read("sales").count() == merged_count > raw_count
    assert workspace.is_up_to_date("features")
    assert run_command(workspace, "settle", "--keep", "raw") == 0
    assert workspace.read("sales").count() == raw_count and not workspace.is_up_to_date(
        "features"
    )


def test_csv_with_declared_schema_produces_same_feature_table(
    spark, finished, odd_dir, tmp_path
):
    write_csv(tables.sales(spark, odd_dir), f"{tmp_path}/sales")
    workspace = Workspace(spark, f"{tmp_path}/work", sales=f"{tmp_path}/sales")
    assert run_command(workspace, "features", "--csv-reading", "declared") == 0
    assert_rows(
        *(
            w.output("features").read(features.FEATURE_TABLE)
            for w in (workspace, finished)
        )
    )
    assert run_command(workspace, "features", "--csv-reading", "inferred") == 0
    assert (
        features.read_features(workspace.output("features"))
        .filter("car_name = 'NA'")
        .isEmpty()
    )


def test_retrained_model_is_promoted_atomically_and_only_if_better(
    spark, data_dir, monkeypatch
):
    workspace = tables.workspace_with_features(spark, data_dir)
    baseline = workspace.run("train", models=[LINEAR])
    assert not workspace.retrain().notes["promoted"]
    assert workspace.output("train").path == baseline.path

    # Synthetic feed that doubles prices and also inserts a copy of each sale under a new id.
    updates = tables.sales(spark, data_dir).withColumns(
        {"selling_price": F.col("selling_price") * 2, "sent_at": F.localtimestamp()}
    )
    inserts = updates.withColumns(
        {"row_id": -1 - F.col("row_id"), "car_name": F.lit("another")}
    )
    workspace.apply_updates(
        updates.union(inserts).withColumn("update_id", F.col("row_id"))
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(train, "save_model", lambda *_: 1 / 0)
        workspace.retrain()
    assert workspace.output("train").path == baseline.path

    current, retrained = sorted(workspace.retrain().read("comparison").collect())
    serving = workspace.output("train")
    train_ids = {row.row_id for row in train.load_split(baseline).train.collect()}
    unseen = [
        r
        for r in serving.read(train.PREDICTIONS).collect()
        if r.row_id not in train_ids
    ]
    assert (
        retrained.is_serving
        and not current.is_serving
        and retrained.rmse < current.rmse
    )
    assert current.train_rows == len(train_ids) and current.test_rows == len(unseen)
    assert retrained.mae == pytest.approx(
        sum(abs(a - p) for _, a, p in unseen) / len(unseen)
    )
    assert train.read_test_mae(serving) > 1.5 * train.read_test_mae(baseline)
