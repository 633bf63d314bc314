"""Partition the regions of the Jaccard similarity join until each fits in a single task.

A *member* is a ``point`` assigned to a ``region`` as a query (``seeks``), a candidate (``offered``), or both.
Three techniques shrink an oversized region without dropping any matching pair:

* Points within half the radius of one centre form a *clique*. By the triangle inequality they all match, so
  pairwise comparisons are skipped and a dense cluster of near-duplicates costs one distance per point.
* Pivots split a region into Voronoi cells, with boundary points replicated.
* A region that pivots cannot split effectively is partitioned into a grid of tiles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayrank.llm import voronoi
from wayrank.llm.arrays import from_binary_array
from wayrank.llm.documents import checkpoint_and_clean_shuffle
from wayrank.operators.skew import broadcast_if_small

_MEMBER_COLUMNS = ("region", "root", "point", "load", "seeks", "offered")
_ASSIGNMENT_SCHEMA = "region string, root long, point long, load long, seeks boolean, offered boolean, part long"


def unpack_sets(column: pa.ChunkedArray) -> np.ndarray:
    """Decode a binary column into one array of shingle hashes per row."""
    values, offsets = from_binary_array(column, np.uint64)
    return np.fromiter(np.split(values, offsets[1:-1]), object, len(column))


@dataclass(frozen=True)
class MetricSpace:
    """The ``sets`` (``point``, ``shingles``) to join within ``radius``, and the maximum load per task."""

    sets: DataFrame
    radius: float
    region_load: int

    def cliques(self, members: DataFrame) -> DataFrame:
        """Return ``point`` and ``clique`` for points near the centre of their largest region, if it is oversized."""
        radius = self.radius
        oversized = self._large(members)
        if oversized.isEmpty():
            return members.select("point", F.col("root").alias("clique")).filter(
                "false"
            )
        oversized_members = members.join(broadcast_if_small(oversized), "region")
        primary_members = (
            oversized_members.groupBy("point")
            .agg(F.max(F.struct("total", *_MEMBER_COLUMNS)).alias("home"))
            .select("home.*")
        )

        def select_core_points(batch: pa.Table, pivots: np.ndarray) -> pa.Table:
            in_core = voronoi.in_core(unpack_sets(batch["shingles"]), pivots, radius)
            return pa.table({"point": batch["point"], "clique": batch["root"]}).filter(
                in_core
            )

        return checkpoint_and_clean_shuffle(
            self._against_pivots(
                primary_members, select_core_points, "point long, clique long"
            )
        )

    def around_cliques(self, members: DataFrame, cliques: DataFrame) -> DataFrame:
        """Avoid self-joining large cliques: clique points query only other points, which in turn query all points."""
        if cliques.isEmpty():
            return members
        members = members.join(cliques, "point", "left")
        clique_loads = members.groupBy("region", "clique").agg(
            F.sum("load").alias("load")
        )
        largest_clique = F.max(
            F.when(F.col("clique").isNotNull(), F.struct("load", "clique"))
        )
        dominant_cliques = (
            clique_loads.groupBy("region")
            .agg(F.sum("load").alias("total"), largest_clique.alias("main"))
            .filter(f"main.load = total OR 2 * main.load > {self.region_load}")
            .selectExpr("region", "main.clique AS main", "main.load < total AS mixed")
        )
        flagged = members.join(
            broadcast_if_small(dominant_cliques), "region", "left"
        ).filter("mixed IS NOT FALSE")
        in_clique = F.expr("(clique = main) IS TRUE")
        clique_columns = {
            "region": _subregion(F.lit("clique")),
            "seeks": in_clique,
            "offered": ~in_clique,
        }
        reassigned = flagged.withColumn("seeks", ~in_clique).union(
            flagged.filter("mixed").withColumns(clique_columns)
        )
        return checkpoint_and_clean_shuffle(reassigned.select(*_MEMBER_COLUMNS))

    def bounded(self, members: DataFrame) -> DataFrame:
        """Split regions iteratively until each fits in a single task."""
        finished = []
        while not (oversized := self._large(members)).isEmpty():
            oversized = broadcast_if_small(oversized)
            finished.append(members.join(oversized, "region", "left_anti"))
            oversized_members = members.join(oversized, "region")
            assigned = checkpoint_and_clean_shuffle(self._placed(oversized_members))
            cells = _aggregate_loads(assigned, "region", "part").withColumn(
                "work", F.expr("sought * offers")
            )
            split_costs = cells.groupBy("region").agg(F.sum("work").alias("work"))
            accepted_splits = split_costs.join(oversized, "region").filter(
                f"work <= {voronoi.MAX_SPLIT_COST_RATIO} * sought * offers"
            )
            split_regions = broadcast_if_small(accepted_splits.select("region"))
            finished.append(
                self._tiles(
                    oversized_members.join(split_regions, "region", "left_anti")
                )
            )
            active_cells = broadcast_if_small(
                cells.filter("work > 0")
                .join(split_regions, "region")
                .select("region", "part")
            )
            cell_members = assigned.join(active_cells, ["region", "part"])
            members = checkpoint_and_clean_shuffle(
                cell_members.withColumn("region", _subregion("part")).drop("part")
            )
        return reduce(
            DataFrame.union,
            (df.select(*_MEMBER_COLUMNS) for df in (*finished, members)),
        )

    def _large(self, members: DataFrame) -> DataFrame:
        return checkpoint_and_clean_shuffle(
            _aggregate_loads(members, "region").filter(f"total > {self.region_load}")
        )

    def _placed(self, crowded: DataFrame) -> DataFrame:
        """Assign members of oversized regions to each Voronoi cell (``part``) where they are a query or candidate."""
        radius = self.radius

        def assign_cells(batch: pa.Table, pivots: np.ndarray) -> pa.Table:
            query_cells, candidate_mask = voronoi.assign_regions(
                unpack_sets(batch["shingles"]), pivots, radius
            )
            is_query = (
                query_cells[:, None] == np.arange(candidate_mask.shape[1])
            ) & batch["seeks"].to_numpy()[:, None]
            is_candidate = candidate_mask & batch["offered"].to_numpy()[:, None]
            row, cell = np.nonzero(is_query | is_candidate)
            columns = {
                name: batch[name].take(row)
                for name in ("region", "root", "point", "load")
            }
            return pa.table(
                {
                    **columns,
                    "seeks": is_query[row, cell],
                    "offered": is_candidate[row, cell],
                    "part": cell,
                }
            )

        return self._against_pivots(crowded, assign_cells, _ASSIGNMENT_SCHEMA)

    def _against_pivots(
        self,
        crowded: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to size-limited batches of members. All batches of a region get the same pivots."""
        num_batches = F.ceil(F.col("total") / self.region_load)
        slots = crowded.filter("seeks").groupBy(
            "region", "total", _assign_salt(F.lit(voronoi.NUM_PIVOTS)).alias("slot")
        )
        pivot_sets = slots.agg(F.min("point").alias("point")).join(self.sets, "point")
        pivots = pivot_sets.select(
            "region", "slot", "shingles", _explode_salts(num_batches)
        ).toDF("of", "slot", "pivot", "for_batch")
        members = crowded.join(self.sets, "point").select(
            *_MEMBER_COLUMNS, "shingles", _assign_salt(num_batches)
        )
        members = members.toDF(*_MEMBER_COLUMNS, "shingles", "batch")
        cogrouped = members.groupBy("region", "batch").cogroup(
            pivots.groupBy("of", "for_batch")
        )
        return cogrouped.applyInArrow(
            lambda batch, batch_pivots: func(
                batch, unpack_sets(batch_pivots.sort_by("slot")["pivot"])
            ),
            schema,
        )

    def _tiles(self, crowded: DataFrame) -> DataFrame:
        """Partition each region into a grid so that every query-candidate pair falls in exactly one tile."""
        num_rows, num_cols = (
            F.ceil(2 * F.col(name) / self.region_load) for name in ("sought", "offers")
        )
        queries = crowded.filter("seeks").withColumns(
            {"offered": F.lit(False), "row": _assign_salt(num_rows)}
        )
        candidates = crowded.filter("offered").withColumns(
            {"seeks": F.lit(False), "column": _assign_salt(num_cols)}
        )
        tiled = queries.withColumn("column", _explode_salts(num_cols)).unionByName(
            candidates.withColumn("row", _explode_salts(num_rows))
        )
        return tiled.withColumn("region", _subregion("row", "column"))


def _aggregate_loads(members: DataFrame, *keys: str) -> DataFrame:
    conditions = {"total": "true", "sought": "seeks", "offers": "offered"}
    return members.groupBy(*keys).agg(
        *(
            F.expr(f"sum(if({cond}, load, 0D)) AS {name}")
            for name, cond in conditions.items()
        )
    )


def _subregion(*suffixes: Column | str) -> Column:
    return F.concat_ws("/", "region", *suffixes)


def _assign_salt(num_salts: Column) -> Column:
    """Hash each member to a salt in ``[0, num_salts)``, independently for each region."""
    return F.pmod(F.xxhash64("region", "point"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
