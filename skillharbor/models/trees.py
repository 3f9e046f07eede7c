"""Random forests and boosted trees for salary prediction. Fitted models are stored as DataFrames of branches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillharbor.functions.batches import IdLists
from skillharbor.functions.literals import complex_literal
from skillharbor.functions.vocabulary import Vocabulary
from skillharbor.models import boosting, regions
from skillharbor.models.blocks import compute_num_partitions, group_indices_by_value
from skillharbor.models.packing import (
    OFFSET_FIELD,
    SPAN_ROWS,
    SPAN_SCHEMA,
    pack_by_span,
    iter_runs,
    unpack_runs,
)
from skillharbor.models.questions import SplitConditions, aggregate_training_rows
from skillharbor.models.regions import Region
from skillharbor.models.splitting import TREE_SCHEMA, TreeSettings, leaves
from skillharbor.models.trunks import NODE, SEED, FitSpec, find_trunk_leaves
from skillharbor.operators.skew import (
    BucketedFrame,
    find_hot_keys,
    map_bucket_pairs,
    lookup_join,
    salt_join_sides,
)
from skillharbor.runtime import (
    collect_bounded,
    run_concurrently,
    estimate_size_bytes,
    create_local_dataframe,
    materialize,
)
from skillharbor.sources.store import Store

# Hyperparameters selected by tuning.
SERVED_FOREST = TreeSettings(
    trees=100, max_depth=50, split_features=26, min_leaf=2, min_split=5
)
BOOSTED_RIVAL = TreeSettings(
    trees=1200, max_depth=13, split_features=14, min_leaf=50, learning_rate=0.05
)

PATIENCE = 30
BROADCAST_MODEL_BYTES = 32 * 2**20
SCORED_ROWS_PER_TASK = 100_000
# Approximate model bytes and packed rows per task when scoring with whole trees.
GROVE_BYTES = 32 * 2**20
GROVE_ROWS = 5_000_000
# Number of (row, tree) traversals per batch, sized so that their arrays stay in the CPU cache.
WALKS_AT_ONCE = 16_000
# Fixed-point scale: leaf values are summed as integers so the result does not depend on summation order.
SCORE_STEPS = 2**30

_BRANCHES = f"region int, tree int, {TREE_SCHEMA}"
_TRUNK = "node int, fit int, depth int, question int, child int, gain double"
_TRUNK_FIELDS = ["fit", "depth", "question", "child", "gain"]
_SUMMARY = "skills array<string>, lowest double, highest double"

# Maps each ensemble to train to the trials evaluated from it, as {trial ID: settings}.
SettingsByFit = dict[FitSpec, dict[int, TreeSettings]]


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble. Predictions sum one leaf value per tree and are clipped to the training salary range."""

    vocabulary: Vocabulary
    salary_range: tuple[float | None, float | None]
    trunk: np.ndarray
    branches: DataFrame

    @classmethod
    def load(cls, store: Store) -> TreeModel:
        (skills, *salary_range), nodes = run_concurrently(
            store.spark,
            store.read("tree_summary", _SUMMARY).first,
            store.read("tree_trunk", _TRUNK).toArrow,
        )
        trunk = np.zeros(len(nodes), NODE)
        for name in _TRUNK_FIELDS:
            trunk[name][nodes["node"].to_numpy()] = nodes[name].to_numpy()
        return cls(
            Vocabulary(skills),
            tuple(salary_range),
            trunk,
            store.read("tree_branches", _BRANCHES),
        )

    def save(self, store: Store) -> None:
        nodes = (
            (node_id, *node)
            for node_id, node in enumerate(self.trunk[_TRUNK_FIELDS].tolist())
        )
        summary_df = create_local_dataframe(
            store.spark, [(self.vocabulary.skills, *self.salary_range)], _SUMMARY
        )
        trunk_df = create_local_dataframe(store.spark, nodes, _TRUNK)
        store.replace_all(
            {
                "tree_branches": self.branches,
                "tree_trunk": trunk_df,
                "tree_summary": summary_df,
            }
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to a DataFrame with ``seniority`` and ``skills`` columns.

        Small models are broadcast. Large models stay distributed, and rows are shuffled to the model's partitions.
        """
        conditions = SplitConditions.about_skills(self.vocabulary)
        can_broadcast = estimate_size_bytes(self.branches) <= BROADCAST_MODEL_BYTES
        score_fn = self._score_in_place if can_broadcast else self._score_by_shuffle
        scored_df = score_fn(
            df.withColumn("yes", conditions.yes), len(conditions.owners)
        )
        min_salary, max_salary = (
            F.lit(bound).cast("double") for bound in self.salary_range
        )
        predicted = F.least(
            F.greatest(F.col("score") / SCORE_STEPS, min_salary), max_salary
        )
        return scored_df.select(
            *df.columns, F.when(min_salary.isNotNull(), predicted).alias("predicted")
        )

    def importances(self) -> DataFrame:
        """Return each feature's fraction of a tree's total gain, averaged over trees with at least one split."""
        feature_ids = SplitConditions.about_skills(self.vocabulary).owners
        feature_names = self.vocabulary.features
        trunk_gains = np.zeros((self.trunk["fit"].max() + 1, len(feature_names)))
        np.add.at(
            trunk_gains,
            (self.trunk["fit"], feature_ids[self.trunk["question"]]),
            self.trunk["gain"],
        )
        # Trunks only have splits when every tree has its own trunk, in which case trunk IDs match tree IDs.
        trunk_gain = F.get(
            complex_literal(trunk_gains.tolist(), "array<array<double>>"), F.col("tree")
        )[F.col("place")]
        gains_df = self.branches.select(
            "tree", F.posexplode("gains").alias("place", "gain")
        )
        tree_gains_df = gains_df.groupBy("tree", "place").agg(
            (F.sum("gain") + F.zeroifnull(trunk_gain)).alias("gain")
        )
        normalized_gain = F.try_divide(
            "gain", F.sum("gain").over(Window.partitionBy("tree"))
        )
        feature = complex_literal(feature_names, "array<string>")[F.col("place")]
        normalized_df = tree_gains_df.select(
            feature.alias("feature"), normalized_gain.alias("share")
        )
        return normalized_df.groupBy("feature").agg(
            F.coalesce(F.avg("share"), F.lit(0.0)).alias("importance")
        )

    @cached_property
    def _broadcast_branches(self) -> Broadcast:
        return self.branches.sparkSession.sparkContext.broadcast(
            _flatten_by_region(self.branches.drop("gains").toArrow())
        )

    def _score_in_place(self, rows: DataFrame, width: int) -> DataFrame:
        trunk = self.trunk
        branches = self._broadcast_branches

        @F.arrow_udf("bigint")
        def score(true_conditions: pa.Array) -> pa.Array:
            condition_matrix = IdLists(true_conditions, width).dense()
            scores = np.zeros(len(true_conditions), np.int64)
            for region_ids in find_trunk_leaves(trunk, condition_matrix):
                for region_id in np.unique(region_ids):
                    in_region = region_ids == region_id
                    scores[in_region] += _sum_leaf_values(
                        branches.value[region_id], condition_matrix[in_region]
                    )
            return pa.array(scores)

        return rows.withColumn("score", score("yes"))

    def _score_by_shuffle(self, rows: DataFrame, width: int) -> DataFrame:
        """Deduplicate rows by condition values, score them and join back. Rows and scores are shuffled as packed runs."""
        rows = materialize(rows)
        distinct_df = (
            rows.select("yes")
            .repartition(compute_num_partitions(rows, rows.count()), "yes")
            .distinct()
        )
        distinct_df = materialize(
            distinct_df.withColumn("row", F.monotonically_increasing_id())
        )
        score_dtype = np.dtype([OFFSET_FIELD, ("score", "i8")])

        def sum_partial_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scores = np.zeros(SPAN_ROWS, np.int64)
            has_score = np.zeros(SPAN_ROWS, bool)
            for batch in batches:
                for run in iter_runs(batch, score_dtype):
                    scores[run["place"]] += run["score"]
                    has_score[run["place"]] = True
            row_ids = batch["span"][0].as_py() * SPAN_ROWS + np.flatnonzero(has_score)
            yield pa.record_batch({"row": row_ids, "score": scores[has_score]})

        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tree_buckets = cores * (
            estimate_size_bytes(self.branches) // (cores * GROVE_BYTES) + 1
        )
        if (
            self.trunk["child"].any()
            and num_tree_buckets < (self.trunk["depth"] == 0).sum()
        ):
            partial_scores_df = self._shares_of_groves(
                distinct_df, width, num_tree_buckets
            )
        else:
            partial_scores_df = self._shares_of_regions(distinct_df, width)
        scores_df = partial_scores_df.groupBy("span").applyInArrow(
            sum_partial_scores, "row bigint, score bigint"
        )
        return lookup_join(
            rows, materialize(distinct_df.join(scores_df, "row").drop("row")), "yes"
        )

    def _shares_of_groves(
        self, kinds: DataFrame, width: int, num_tree_buckets: int
    ) -> DataFrame:
        """Compute partial scores per task-sized bucket of whole trees, shuffling one copy of each row per bucket."""
        trunk = self.trunk
        dtype = regions.record_dtype(kinds, width)

        def score_bucket(runs: pa.Table, branches: pa.Table) -> pa.Table:
            trees = _flatten_trees(trunk, branches)
            empty = np.zeros(0, np.int64)
            partial_scores = [pack_by_span(empty, {"score": empty})]
            for run in iter_runs(runs, dtype):
                partial_scores.append(
                    pack_by_span(
                        run["row"],
                        {
                            "score": _sum_leaf_values(
                                trees, regions.unpack_conditions(run, width)
                            )
                        },
                    )
                )
            return pa.concat_tables(map(pa.table, partial_scores))

        runs_df = regions.place(kinds, np.zeros(1, NODE), width)
        num_row_buckets = max(ceil(kinds.count() / GROVE_ROWS), 1)
        bucketed_trees = BucketedFrame(
            self.branches.drop("gains"), F.col("tree"), num_tree_buckets
        )
        return map_bucket_pairs(
            BucketedFrame(runs_df, F.xxhash64("packed"), num_row_buckets),
            bucketed_trees,
            score_bucket,
            SPAN_SCHEMA,
        )

    def _shares_of_regions(self, kinds: DataFrame, width: int) -> DataFrame:
        """Compute partial scores per region, shuffling one copy of each row per trunk to the region it reaches."""
        dtype = regions.record_dtype(kinds, width)

        def score_region(runs: pa.Table, branches: pa.Table) -> pa.Table:
            (trees,), records = _flatten_by_region(branches).values(), unpack_runs(
                runs, dtype
            )
            return pa.table(
                pack_by_span(
                    records["row"],
                    {
                        "score": _sum_leaf_values(
                            trees, regions.unpack_conditions(records, width)
                        )
                    },
                )
            )

        sizes_df = regions.compute_region_sizes(kinds, self.trunk, width)
        hot_keys_df = materialize(
            find_hot_keys(sizes_df, ["region"], SCORED_ROWS_PER_TASK, "size")
        )
        salted_sides = salt_join_sides(
            regions.place(kinds, self.trunk, width),
            self.branches.drop("gains"),
            hot_keys_df,
            "slice",
        )
        grouped_runs, grouped_branches = (
            side.groupBy("region", "slice") for side in salted_sides
        )
        return grouped_runs.cogroup(grouped_branches).applyInArrow(
            score_region, SPAN_SCHEMA
        )


def _flatten_branches(branches: pa.Table, offset: int = 0) -> tuple[np.ndarray, ...]:
    """Concatenate branches into (roots, conditions, children, fixed-point values), numbering nodes from ``offset``."""
    list_columns = branches.select(["questions", "children", "values"]).columns
    conditions, children, values = (
        pc.list_flatten(column).to_numpy() for column in list_columns
    )
    sizes = pc.list_value_length(branches["values"]).to_numpy()
    roots = offset + np.cumsum(sizes) - sizes
    children = np.where(children > 0, children + np.repeat(roots, sizes), 0)
    return roots, conditions, children, np.rint(values * SCORE_STEPS).astype(np.int64)


def _flatten_by_region(branches: pa.Table) -> dict[int, tuple[np.ndarray, ...]]:
    region_ids = branches["region"].to_numpy()
    return {
        region_id: _flatten_branches(branches.filter(region_ids == region_id))
        for region_id in np.unique(region_ids).tolist()
    }


def _flatten_trees(trunk: np.ndarray, branches: pa.Table) -> tuple[np.ndarray, ...]:
    """Like ``_flatten_branches``, for whole trees with one trunk each. Trunk leaves are replaced by branch roots."""
    (branch_roots, *branch_arrays), region_ids = (
        _flatten_branches(branches, len(trunk)),
        branches["region"].to_numpy(),
    )
    trunk_arrays = (
        trunk["question"].copy(),
        trunk["child"].astype(np.int64),
        np.zeros(len(trunk), np.int64),
    )
    for trunk_array, branch_array in zip(trunk_arrays, branch_arrays, strict=True):
        trunk_array[region_ids] = branch_array[branch_roots - len(trunk)]
    return np.unique(trunk["fit"][region_ids]), *map(
        np.concatenate, zip(trunk_arrays, branch_arrays, strict=True)
    )


def _sum_leaf_values(trees: tuple[np.ndarray, ...], answers: np.ndarray) -> np.ndarray:
    roots, conditions, children, values = trees
    sums = []
    for rows in np.array_split(answers, len(answers) // WALKS_AT_ONCE + 1):
        root_batches = np.array_split(
            roots, len(roots) * len(rows) // WALKS_AT_ONCE + 1
        )
        sums.append(
            sum(
                values[leaves(conditions, children, rows, batch)].sum(axis=0)
                for batch in root_batches
            )
        )
    return np.concatenate(sums)


def _get_training_rows_and_range(
    offers: DataFrame, questions: SplitConditions, is_held_out: Column
) -> list:
    """Return the aggregated training rows (held-out offers are part 1) and the salary range of the remaining offers."""
    return run_concurrently(
        offers.sparkSession,
        lambda: aggregate_training_rows(offers, questions, is_held_out.cast("int")),
        lambda: tuple(
            offers.filter(~is_held_out)
            .agg(F.min("salary_mean"), F.max("salary_mean"))
            .first()
        ),
    )


def fit_forest(
    offers: DataFrame,
    vocabulary: Vocabulary,
    settings: TreeSettings = SERVED_FOREST,
    seed: int = SEED,
    region_rows: int = regions.REGION_ROWS,
) -> TreeModel:
    """Fit a random forest for ``salary_mean``. Deterministic given offers, settings and seed, for any ``region_rows``."""
    conditions = SplitConditions.about_skills(vocabulary)
    (rows, salary_range), feature_ids = (
        _get_training_rows_and_range(offers, conditions, F.lit(False)),
        conditions.owners,
    )

    def build_branch_table(region: Region) -> pa.Table:
        tables = []
        for tree_ids, nodes in region.branches:
            keys = {
                "region": np.full(len(tree_ids), region.number, np.int32),
                "tree": tree_ids.astype(np.int32),
            }
            tables.append(
                pa.table(
                    keys
                    | nodes._replace(values=nodes.values / settings.trees).by_tree(
                        feature_ids
                    )
                )
            )
        return pa.concat_tables(tables)

    forests = [FitSpec(settings, seed=seed)]
    trunk, branches_df = regions.grow_regions(
        rows.drop("row"),
        feature_ids,
        forests,
        build_branch_table,
        _BRANCHES,
        region_rows,
    )
    return TreeModel(vocabulary, salary_range, trunk, materialize(branches_df))


def fit_boosted(
    offers: DataFrame,
    vocabulary: Vocabulary,
    is_validation: Column,
    settings: TreeSettings = BOOSTED_RIVAL,
    seed: int = SEED,
    task_rows: int = boosting.TASK_ROWS,
) -> TreeModel:
    """Fit boosted trees for ``salary_mean`` with early stopping, keeping stages up to the lowest validation error."""
    conditions = SplitConditions.about_skills(vocabulary)
    rows, salary_range = _get_training_rows_and_range(offers, conditions, is_validation)
    stages_df = boosting.boost(
        rows,
        conditions.owners,
        [FitSpec(settings, held_out=1, seed=seed)],
        PATIENCE,
        task_rows,
    )
    selected_stages_df = stages_df.filter(
        F.col("tree") <= stages_df.filter("improves").agg(F.max("tree")).first()[0]
    )
    branches_df = selected_stages_df.drop("improves", "error").withColumnRenamed(
        "fit", "region"
    )
    return TreeModel(vocabulary, salary_range, np.zeros(1, NODE), branches_df)


def held_out_scores(
    rows: DataFrame,
    owners: np.ndarray,
    trials: Sequence[FitSpec],
    task_rows: int | None = None,
) -> list[tuple[float | None, float | None]]:
    """Return each trial's MSE and R2 on its held-out fold of ``aggregate_training_rows``, or None where undefined.

    A prefix of an ensemble is a smaller ensemble, and a depth-truncated forest is a shallower forest, so trials that
    differ only in these ways are scored from the same trees. ``task_rows`` overrides the maximum rows per task.
    """
    trial_groups = defaultdict(dict)
    for trial_id, trial in enumerate(trials):
        depth = trial.settings.max_depth if trial.settings.is_boosted else 0
        trial_groups[
            replace(trial, settings=replace(trial.settings, trees=0, max_depth=depth))
        ][trial_id] = trial.settings
    forests, boosted, errors = {}, {}, {}
    for base_spec, group in trial_groups.items():
        max_params = {
            name: max(getattr(settings, name) for settings in group.values())
            for name in ("trees", "max_depth")
        }
        fit_spec = replace(
            base_spec, settings=replace(base_spec.settings, **max_params)
        )
        (boosted if base_spec.settings.is_boosted else forests)[fit_spec] = group
    if forests:
        region_rows = task_rows or regions.REGION_ROWS
        for batch in regions.batch_forests(
            list(forests), rows.count(), len(owners), region_rows
        ):
            errors |= _compute_forest_errors(
                rows, owners, {forest: forests[forest] for forest in batch}, region_rows
            )
    if boosted:
        errors |= _compute_boosting_errors(
            rows, owners, boosted, task_rows or boosting.TASK_ROWS
        )
    variance = F.expr("sum(squares) / sum(weight) - pow(sum(total) / sum(weight), 2)")
    fold_stats = {
        row[0]: row[1:]
        for row in collect_bounded(
            rows.groupBy("part").agg(F.sum("weight"), variance), "parts"
        )
    }

    def compute_metrics(
        error: float | None, offers: float = 0.0, variance: float = 0.0
    ) -> tuple[float | None, float | None]:
        return error / offers if offers else None, (
            1 - error / offers / variance if variance > 0 else None
        )

    return [
        compute_metrics(errors.get(trial_id), *fold_stats.get(trial.held_out, ()))
        for trial_id, trial in enumerate(trials)
    ]


def _compute_boosting_errors(
    rows: DataFrame, owners: np.ndarray, trial_groups: SettingsByFit, task_rows: int
) -> dict[int, float]:
    last_stages = {
        settings.trees - 1
        for group in trial_groups.values()
        for settings in group.values()
    }
    stages_df = boosting.boost(
        rows, owners, list(trial_groups), task_rows=task_rows
    ).filter(F.col("tree").isin(last_stages))
    errors = {
        row[:2]: row.error
        for row in collect_bounded(
            stages_df.select("fit", "tree", "error"), "stage errors"
        )
    }
    return {
        trial_id: errors.get((fit_id, settings.trees - 1))
        for fit_id, group in enumerate(trial_groups.values())
        for trial_id, settings in group.items()
    }


def _compute_forest_errors(
    rows: DataFrame, owners: np.ndarray, trial_groups: SettingsByFit, region_rows: int
) -> dict[int, float]:
    """Compute each trial's held-out squared error from per-region partial scores, so trees are never shuffled.

    Partial scores are emitted per trial depth and per *tier*: the trees added between consecutive ensemble sizes.
    """
    forests = list(trial_groups)
    groups = list(trial_groups.values())
    sizes_by_forest = [
        np.unique([settings.trees for settings in group.values()]) for group in groups
    ]
    depths_by_forest = [
        np.unique([settings.max_depth for settings in group.values()])
        for group in groups
    ]

    def compute_partial_scores(region: Region) -> pa.Table:
        sizes = sizes_by_forest[region.forest]
        depths = depths_by_forest[region.forest]
        held_out = region.rows[region.rows["part"] == forests[region.forest].held_out]
        condition_matrix, has_first_tree = (
            regions.unpack_conditions(held_out, len(owners)),
            False,
        )
        scores_by_tier = defaultdict(
            lambda: np.zeros((len(depths), len(held_out)), np.int64)
        )
        for tree_ids, nodes in region.branches:
            node_ids = np.arange(len(tree_ids))
            tiers = dict(
                group_indices_by_value(np.searchsorted(sizes, tree_ids, "right"))
            )
            has_first_tree |= tree_ids[0] == forests[region.forest].first_tree
            for depth_index, depth in enumerate(depths):
                children = nodes.children * (len(region.means) + nodes.depths < depth)
                node_ids = leaves(nodes.questions, children, condition_matrix, node_ids)
                values = nodes.values[node_ids]
                if depth < len(region.means):
                    values[:] = region.means[depth]
                fixed_point_values = np.rint(values / sizes[-1] * SCORE_STEPS).astype(
                    np.int64
                )
                for tier, tree_indices in tiers.items():
                    scores_by_tier[tier][depth_index] += fixed_point_values[
                        tree_indices
                    ].sum(axis=0)
        tables = []
        for tier, scores in scores_by_tier.items():
            # Zeros compress well, so emit salaries with only one tree and delta-encode scores, which rarely change with depth.
            label_sums = {
                name: held_out[name] * (has_first_tree and tier == min(scores_by_tier))
                for name in ("weight", "total")
            }
            runs = pack_by_span(
                held_out["row"],
                label_sums | {"added": np.diff(scores, axis=0, prepend=0).T},
            )
            keys = {"region": region.number, "forest": region.forest, "tier": tier}
            tables.append(
                pa.table(
                    {
                        name: np.full(len(runs["span"]), key)
                        for name, key in keys.items()
                    }
                    | runs
                )
            )
        return pa.concat_tables(tables)

    def compute_span_errors(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trials, sizes, depths = (
            values[key[0].as_py()]
            for values in (groups, sizes_by_forest, depths_by_forest)
        )
        dtype = np.dtype(
            [
                OFFSET_FIELD,
                ("weight", "f8"),
                ("total", "f8"),
                ("added", "i8", (len(depths),)),
            ]
        )
        deltas = np.zeros((len(sizes) + 1, SPAN_ROWS, len(depths)), np.int64)
        sums = np.zeros((2, SPAN_ROWS))
        for batch in batches:
            for tier, run in zip(
                batch["tier"].to_pylist(), iter_runs(batch, dtype), strict=True
            ):
                deltas[tier, run["place"]] += run["added"]
                sums[:, run["place"]] += run["weight"], run["total"]
        (weight, total), cumulative_scores, errors = (
            sums[:, sums[0] > 0],
            deltas[:, sums[0] > 0].cumsum(0).cumsum(2),
            [],
        )
        for trial in trials.values():
            scores = cumulative_scores[
                np.searchsorted(sizes, trial.trees),
                :,
                np.searchsorted(depths, trial.max_depth),
            ]
            predicted = scores / SCORE_STEPS * (sizes[-1] / trial.trees)
            errors.append((predicted * (weight * predicted - 2 * total)).sum())
        yield pa.record_batch({"trial": list(trials), "error": errors})

    schema = f"region bigint, forest bigint, tier bigint, {SPAN_SCHEMA}"
    _, partial_scores_df = regions.grow_regions(
        rows, owners, forests, compute_partial_scores, schema, region_rows
    )
    by_trial = (
        partial_scores_df.groupBy("forest", "span")
        .applyInArrow(compute_span_errors, "trial bigint, error double")
        .groupBy("trial")
    )
    # Sum in a deterministic order so that trials with identical predictions get exactly the same error.
    ordered_sum = F.expr(
        "aggregate(sort_array(collect_list(error)), 0D, (total, error) -> total + error)"
    )
    squares_by_fold = dict(
        collect_bounded(rows.groupBy("part").sum("squares"), "parts")
    )
    fold_by_trial = {
        trial_id: forest.held_out
        for forest, trials in trial_groups.items()
        for trial_id in trials
    }
    errors = collect_bounded(by_trial.agg(ordered_sum), "trials")
    return {
        trial_id: squares_by_fold[fold_by_trial[trial_id]] + error
        for trial_id, error in errors
    }
