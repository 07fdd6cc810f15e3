"""Train forests that differ only in maximum depth with a single fit.

Trees are built level by level, and no level depends on the maximum depth. A shallow forest can
therefore be obtained by pruning a deeper one with the same data, tree count, bins and seed.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_contains, col, get, lit, when

from changescore.functions.json_text import nested_literal
from changescore.model.forest import ForestSettings, fit_forest
from changescore.workspace import own_work_folders, new_work_dir


def group_depth_variants(
    grid: Collection[ForestSettings],
) -> list[list[ForestSettings]]:
    """Group settings that differ only in depth, ordering the groups by descending tree count."""
    groups = {}
    for settings in sorted(grid, key=lambda variant: -variant.trees):
        groups.setdefault(replace(settings, max_depth=0), []).append(settings)
    return list(groups.values())


def fit_depth_variants(
    vectors: DataFrame, variants: Collection[ForestSettings]
) -> dict[ForestSettings, RandomForestClassificationModel]:
    """Fit the deepest forest in a `group_depth_variants` group and prune it to derive the rest."""
    spark = vectors.sparkSession
    deepest = max(variants, key=lambda variant: variant.max_depth)
    forests = {deepest: fit_forest(vectors, deepest)}
    with own_work_folders(spark):
        model_dir = new_work_dir(spark, "forest")
        forests[deepest].save(model_dir)
        for settings in set(variants) - {deepest}:
            forests[settings] = _load_pruned_forest(spark, model_dir, settings)
    return forests


def _load_pruned_forest(
    spark: SparkSession, model_dir: str, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Load the forest saved in `model_dir`, pruned to `settings.max_depth`."""
    nodes = spark.read.parquet(f"{model_dir}/data")
    trees = [{} for _ in range(settings.trees)]
    fields = (
        f"nodeData.{name}" for name in ("id", "prediction", "leftChild", "rightChild")
    )
    for node in nodes.select("treeID", *fields).collect():
        trees[node.treeID][node.id] = node
    leaf_ids = [_find_leaves_at_depth(tree, 0, settings.max_depth) for tree in trees]
    tree_leaf_ids = get(nested_literal(leaf_ids, "array<array<int>>"), "treeID")
    node = col("nodeData")
    leaf_node = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
    pruned_node = when(array_contains(tree_leaf_ids, node["id"]), leaf_node).otherwise(
        node
    )

    pruned_dir = new_work_dir(spark, "forest")
    nodes.withColumn("nodeData", pruned_node).write.parquet(f"{pruned_dir}/data")
    spark.read.parquet(f"{model_dir}/treesMetadata").write.parquet(
        f"{pruned_dir}/treesMetadata"
    )
    spark.read.text(f"{model_dir}/metadata").write.text(f"{pruned_dir}/metadata")
    return RandomForestClassificationModel.load(pruned_dir)


def _find_leaves_at_depth(tree: Mapping[int, Row], root: int, depth: int) -> list[int]:
    """Return the leaf ids of a tree pruned to `depth`.

    As in a regular fit, sibling leaves with the same prediction are merged.
    """
    node = tree[root]
    if not depth or node.leftChild < 0:
        return [root]
    leaf_ids = _find_leaves_at_depth(
        tree, node.leftChild, depth - 1
    ) + _find_leaves_at_depth(tree, node.rightChild, depth - 1)
    return (
        leaf_ids
        if len({tree[leaf_id].prediction for leaf_id in leaf_ids}) > 1
        else [root]
    )
