"""Where a ranking run keeps its rank tables, and how a stopped run goes on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.prepared import PreparedGraph, edge_content, load_graph, prepare_graph
from linkrank.session import delete_path, new_run_dir, path_exists, write_record


class RunStore:
    """Writes each turn's rank table to a new folder and removes those that nothing needs."""

    #: Most updates between two tables.
    updates_a_turn = 8

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark, self.root = spark, root or new_run_dir(spark, "pagerank-ranks")
        self.spare: list[str] = []  # tables of this run that aren't any run's result
        self.path = ""

    def resume(self, runs: list):
        """Steps and ranks to go on from, or None."""
        return None

    def save(self, ranks: DataFrame) -> DataFrame:
        self.path = f"{self.root}/{uuid.uuid4().hex}"
        ranks.write.parquet(self.path)
        return self.spark.read.schema(ranks.schema).parquet(self.path)

    def commit(self, steps: list[dict], is_result: bool) -> None:
        """Note that the saved table is complete; ``is_result`` if a run ends with it."""
        if not is_result:
            self.spare.append(self.path)
        # The last two tables stay: the newest is read by the next update.
        while len(self.spare) + is_result > 2:
            delete_path(self.spark, self.spare.pop(0))

    def discard(self) -> None:
        """Remove what a failed run leaves."""
        for path in {*self.spare, self.path} - {""}:
            delete_path(self.spark, path)


class ResumableStore(RunStore):
    """Keeps a run's graph, its trace and its last two rank tables under a folder of the caller.

    ``graph.json`` names the edges and settings that the folder belongs to, and each finished
    update leaves a small record with its measures and the place of its table.  Tables are
    written to new folders, so what a stopped run left half done is never read.
    """

    updates_a_turn = 1

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder.rstrip('/')}/ranks")
        self.folder = folder.rstrip("/")

    def open_graph(self, edges: DataFrame, run, options: dict) -> PreparedGraph:
        """The run's graph, prepared now or by the run that stopped; other edges or settings are refused."""
        settings = {name: getattr(run, name) for name in ("damping", "dead_ends", "distinct", "num_nodes")}
        for name in ("initial_ranks", "restart"):
            table = getattr(run, name)
            if table is not None:
                digest = F.sum(F.xxhash64("id", "rank").cast("decimal(20,0)")).cast("string")
                table = table.agg(digest).first()[0]
            settings[name] = table
        record = f"{self.folder}/graph.json"
        if not path_exists(self.spark, record):
            root = f"{self.folder}/graph-{uuid.uuid4().hex}"
            graph = prepare_graph(edges, folder=root, **options)
            write_record(self.spark, record, settings | graph.content | {"root": root})
            return graph
        then = self.spark.read.json(record).first().asDict()
        now = settings | edge_content(edges, run.distinct, then["seed"])
        if any(then.get(name) != value for name, value in now.items()):
            raise ValueError(f"{self.folder} holds another run: {then}, not {now}")
        return load_graph(self.spark, then["root"], edges.schema["src"].dataType, then)

    def resume(self, runs: list):
        (run,) = runs
        records = f"{self.folder}/updates"
        if not path_exists(self.spark, records):
            return None
        steps = sorted((r.asDict() for r in self.spark.read.json(records).collect()), key=lambda r: r["iteration"])
        # A run with a looser stop rule ends earlier than the one that wrote the records.
        end = next((k for k in range(len(steps) + 1) if run.is_done(steps[:k])), len(steps))
        if not end or not path_exists(self.spark, f"{steps[end - 1]['table']}/_SUCCESS"):
            return None
        return steps[:end], self.spark.read.parquet(steps[end - 1]["table"])

    def commit(self, steps: list[dict], is_result: bool) -> None:
        (step,) = steps
        write_record(self.spark, f"{self.folder}/updates/{step['iteration']:06d}.json", step | {"table": self.path})
        super().commit(steps, is_result)

    def discard(self) -> None:
        """A failed run keeps its updates, to go on from them."""
