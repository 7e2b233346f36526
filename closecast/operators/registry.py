"""The model registry: lineage, saved hyperparameters, metric logs, versions and the Production alias."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closecast.functions.numeric import finite_or_null
from closecast.functions.sql import (
    all_not_null,
    with_sql_columns,
    literal,
    to_aliased_columns,
)
from closecast.functions.text import (
    parse_json_object,
    parse_json_string_list,
    matches_regex,
)
from closecast.operators.baskets import get_basket_ids, members
from closecast.operators.skew import top_n_per_key

PRODUCTION = "Production"
FINAL_MAPE = "final_avg_mape_test"
DEFAULT_MODEL_TYPE = "lstm"

# The hyperparameters that tuning saves for a recurrent network.
INTEGER_SETTINGS = ("batch_size", "hidden_size", "num_layers")
REAL_SETTINGS = ("dropout_rate", "learning_rate")

_VERSION_NUMBER_PATTERN = r"\A[1-9][0-9]{0,8}\z"

# Intraday model types are suffixed with their bar interval, as in ``ridge_on_changes@5min``. Daily jobs do not recognize
# these types, so they neither serve nor promote them.
_INTERVAL_SUFFIX_PATTERN = r"@[0-9]+min\z"
ARCHITECTURE_EXPR = (
    f"regexp_replace(model_type, {literal(_INTERVAL_SUFFIX_PATTERN)}, '')"
)


def get_interval_model_type(minutes: int | None) -> str:
    """Return a SQL expression for the ``model_type`` registered for the given bar interval."""
    return f"concat(model_type, '@{minutes}min')" if minutes else "model_type"


def get_interval_alias(minutes: int) -> str:
    """Return the live version's alias for the given bar interval. Plain Production is reserved for daily models."""
    return f"{PRODUCTION}@{minutes}min"


def last_score_expr(metric: str) -> str:
    """Return a SQL expression for the last score a run logged for ``metric``, or null if there is none."""
    return f"try_element_at(filter(metrics, entry -> entry.metric = {literal(metric)}), -1).score"


def parse_version_numbers(versions: DataFrame) -> DataFrame:
    """Keep rows whose ``version_no`` is a plain positive integer, and add it as ``version`` for numeric ordering."""
    return with_sql_columns(
        versions.filter(matches_regex("version_no", _VERSION_NUMBER_PATTERN)),
        version="try_cast(version_no AS int)",
    )


def get_live_versions(versions: DataFrame) -> DataFrame:
    """Return each basket's highest version with the Production alias, and its run ID."""
    production_versions = parse_version_numbers(versions).filter(
        f"alias_name = '{PRODUCTION}'"
    )
    live_versions = top_n_per_key(production_versions, ["basket_id"], "version DESC")
    return live_versions.selectExpr(
        "basket_id", "version AS live_version", "model_run_id"
    )


def lineage(
    watchlist: DataFrame, versions: DataFrame, runs: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Trace each basket's lineage from alias to version, run and dataset, and report the first broken reference."""
    return join_lineage(
        get_basket_ids(watchlist).join(
            get_live_versions(versions), "basket_id", "left"
        ),
        runs,
        datasets,
    )


def get_interval_lineage(
    watchlist: DataFrame,
    versions: DataFrame,
    runs: DataFrame,
    datasets: DataFrame,
    minutes: int,
) -> DataFrame:
    """Return each basket's :func:`lineage` for an intraday interval, using its aliased version or else its highest."""
    finished_runs = runs.filter(
        f"run_status = 'FINISHED' AND endswith(model_type, '@{minutes}min')"
    )
    interval_versions = parse_version_numbers(versions).join(
        finished_runs, ["basket_id", "model_run_id"], "left_semi"
    )
    live_versions = top_n_per_key(
        interval_versions,
        ["basket_id"],
        f"alias_name <=> '{get_interval_alias(minutes)}' DESC, version DESC",
    )
    selected_versions = live_versions.selectExpr(
        "basket_id", "version AS live_version", "model_run_id"
    )
    lineage_df = join_lineage(
        get_basket_ids(watchlist).join(selected_versions, "basket_id", "left"),
        runs,
        datasets,
        no_version="no_version",
    )
    return with_sql_columns(lineage_df, model_type=ARCHITECTURE_EXPR)


def join_lineage(
    selected_versions: DataFrame,
    runs: DataFrame,
    datasets: DataFrame,
    no_version: str = "no_alias",
) -> DataFrame:
    """Join rows with a ``live_version`` and ``model_run_id`` to their run and dataset, and add a ``lineage`` status."""

    def valid_list_or_null(column: str) -> str:
        is_valid = f"size({column}) > 0 AND size(array_distinct(array_compact({column}))) = size({column})"
        return f"IF({is_valid}, {column}, NULL)"

    run_lookup = runs.selectExpr(
        "model_run_id", "model_type", "dataset_run_id", "true AS has_run"
    )
    dataset_lookup = datasets.filter("dataset_run_id != ''").select(
        "dataset_run_id",
        *to_aliased_columns(
            has_dataset="true",
            tickers=f"IF(size(scaler_tickers) > 0, scaler_tickers, {parse_json_string_list('tickers_json')})",
            features=parse_json_string_list("feature_columns_json"),
        ),
    )
    joined = selected_versions.join(run_lookup, "model_run_id", "left").join(
        dataset_lookup, "dataset_run_id", "left"
    )
    return with_sql_columns(
        joined,
        tickers=valid_list_or_null("tickers"),
        features=valid_list_or_null("features"),
    ).selectExpr(
        *selected_versions.columns,
        "model_type",
        "dataset_run_id",
        "tickers",
        "features",
        f"""CASE WHEN live_version IS NULL THEN {literal(no_version)}
                WHEN has_run IS NULL THEN 'no_run'
                WHEN nullif(dataset_run_id, '') IS NULL THEN 'no_dataset_id'
                WHEN has_dataset IS NULL THEN 'no_dataset'
                WHEN tickers IS NULL OR features IS NULL THEN 'bad_lists'
                ELSE 'ok' END AS lineage""",
    )


def get_latest_datasets(datasets: DataFrame) -> DataFrame:
    """Return each basket's most recently processed dataset."""
    return top_n_per_key(
        datasets, ["basket_id"], "processed_at DESC, dataset_run_id DESC"
    )


def compute_dataset_coverage(datasets: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each basket's latest dataset with its parsed feature and ticker lists and a count of uncovered members."""
    latest_datasets = get_latest_datasets(datasets).select(
        "basket_id",
        "dataset_run_id",
        "processed_at",
        *to_aliased_columns(
            features=parse_json_string_list("feature_columns_json"),
            tickers=parse_json_string_list("tickers_json"),
        ),
    )
    covered_members = latest_datasets.selectExpr(
        "basket_id", "explode(tickers) AS ticker"
    )
    uncovered_counts = (
        members(watchlist)
        .join(covered_members, ["basket_id", "ticker"], "left_anti")
        .groupBy("basket_id")
        .count()
    )
    coverage = latest_datasets.join(uncovered_counts, "basket_id", "left")
    return with_sql_columns(
        coverage, n_uncovered="IF(tickers IS NULL, NULL, coalesce(count, 0))"
    ).drop("count")


def parse_saved_settings(datasets: DataFrame) -> DataFrame:
    """Parse each dataset's tuned hyperparameters. They are all null unless ``params_state`` is 'ok'."""

    def extract_numeric_param(name: str, json_types: str, sql_type: str) -> str:
        value = f"saved['{name}']"
        has_expected_type = matches_regex(
            f"schema_of_variant({value})", rf"\A({json_types})"
        )
        return f"IF({has_expected_type}, try_variant_get({value}, '$', '{sql_type}'), NULL)"

    param_exprs = {
        name: extract_numeric_param(name, "BIGINT", "int") for name in INTEGER_SETTINGS
    }
    param_exprs |= {
        name: finite_or_null(
            extract_numeric_param(name, "BIGINT|DECIMAL|DOUBLE", "double")
        )
        for name in REAL_SETTINGS
    }
    parsed = with_sql_columns(
        with_sql_columns(datasets, saved=parse_json_object("best_params_json")),
        **param_exprs,
        model_type=f"coalesce(try_variant_get(saved['model_type'], '$', 'string'), '{DEFAULT_MODEL_TYPE}')",
    )
    is_valid = all_not_null(param_exprs)
    return parsed.select(
        "dataset_run_id",
        "basket_id",
        "processed_at",
        *to_aliased_columns(
            params_state=f"IF(best_params_json IS NULL, 'missing', IF({is_valid}, 'ok', 'invalid'))",
            **{
                name: f"IF({is_valid}, {name}, NULL)"
                for name in (*param_exprs, "model_type")
            },
        ),
    )


def select_best_epochs(runs: DataFrame) -> DataFrame:
    """Select each run's first epoch with the lowest test loss, or its last epoch if no test loss was logged."""
    loss_entries = runs.selectExpr(
        "model_run_id", "posexplode(metrics) AS (position, entry)"
    ).filter(
        "entry.metric IN ('train_loss', 'test_loss') AND entry.epoch_no IS NOT NULL"
    )
    loss_exprs = {
        name: f"max_by({finite_or_null('entry.score')}, IF(entry.metric = '{name}', position, NULL))"
        for name in ("train_loss", "test_loss")
    }
    sort_key = "struct(coalesce(test_loss, double('inf')), IF(test_loss IS NULL, -1L, 1L) * epoch_no)"
    best_epochs = (
        loss_entries.groupBy("model_run_id", "entry.epoch_no")
        .agg(*to_aliased_columns(**loss_exprs))
        .groupBy("model_run_id")
        .agg(
            *to_aliased_columns(
                n_epochs="count(*)",
                kept=f"min_by(struct(epoch_no, train_loss, test_loss), {sort_key})",
            )
        )
    )
    return runs.join(best_epochs, "model_run_id", "left").selectExpr(
        "model_run_id",
        "int(coalesce(n_epochs, 0)) AS n_epochs",
        "try_add(kept.epoch_no, 1) AS kept_epoch",
        "kept.train_loss",
        "kept.test_loss",
    )


def incumbents(runs: DataFrame, versions: DataFrame, metric: str) -> DataFrame:
    """Return the live version and its ``live_score`` for each basket that has runs. Either is null if missing."""
    run_scores = runs.select(
        "model_run_id", *to_aliased_columns(live_score=last_score_expr(metric))
    )
    live_scores = (
        get_live_versions(versions)
        .join(run_scores, "model_run_id", "left")
        .drop("model_run_id")
    )
    return get_basket_ids(runs).join(live_scores, "basket_id", "left")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each basket's most recently started run on daily bars, regardless of status."""
    return top_n_per_key(
        runs.filter(f"model_type <=> {ARCHITECTURE_EXPR}"),
        ["basket_id"],
        "started_at DESC, model_run_id DESC",
    )


def evaluate_challengers(
    candidates: DataFrame, live_scores: DataFrame, metric: str, higher_is_better: bool
) -> DataFrame:
    """Compare one candidate run per basket with its :func:`incumbents` row.

    A candidate must have a score. It is flagged for promotion if the live model has no score or a strictly worse one;
    NaN is neither better nor worse than any value.
    """
    candidate_scores = candidates.select(
        "basket_id",
        *to_aliased_columns(
            candidate_run_id="model_run_id", candidate_score=last_score_expr(metric)
        ),
    )
    is_better = f"candidate_score {'>' if higher_is_better else '<'} live_score"
    return with_sql_columns(
        candidate_scores.join(live_scores, "basket_id", "left"),
        promote=f"""candidate_score IS NOT NULL AND (live_score IS NULL
                    OR {is_better} AND NOT isnan(candidate_score) AND NOT isnan(live_score))""",
    )


def with_winning_version(decisions: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``won_version``: the highest registered version of a promoted candidate, if it has one."""
    registered_versions = (
        parse_version_numbers(versions)
        .groupBy("basket_id", col("model_run_id").alias("candidate_run_id"))
        .agg(*to_aliased_columns(won_version="max(version)"))
    )
    joined = decisions.join(
        registered_versions, ["basket_id", "candidate_run_id"], "left"
    )
    return with_sql_columns(joined, won_version="IF(promote, won_version, NULL)")


def compute_alias_changes(
    versions: DataFrame, targets: DataFrame, alias: str = PRODUCTION
) -> DataFrame:
    """Return the version rows to update so that only each target basket's ``new_version`` has the alias."""
    is_target = "version_no = string(new_version)"
    affected_versions = versions.join(
        targets.select("basket_id", "new_version").dropna(), "basket_id"
    )
    versions_to_update = affected_versions.filter(
        f"({is_target}) != (alias_name <=> '{alias}')"
    )
    return with_sql_columns(
        versions_to_update, alias_name=f"IF({is_target}, '{alias}', NULL)"
    ).drop("new_version")


def build_next_versions(
    new_runs: DataFrame, versions: DataFrame, created_at: datetime
) -> DataFrame:
    """Build the next version row, with no alias, for each basket's new run. Already registered runs are skipped."""
    max_versions = (
        parse_version_numbers(versions)
        .groupBy("basket_id")
        .agg(*to_aliased_columns(highest="max(version)"))
    )
    unregistered_runs = new_runs.join(
        versions, ["basket_id", "model_run_id"], "left_anti"
    )
    return unregistered_runs.join(max_versions, "basket_id", "left").select(
        "basket_id",
        "model_run_id",
        *to_aliased_columns(
            version_no="string(coalesce(highest, 0) + 1)",
            alias_name="string(NULL)",
            created_at=literal(created_at),
        ),
    )
