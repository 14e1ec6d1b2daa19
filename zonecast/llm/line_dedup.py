"""Remove lines that many documents share, with levelled sorted runs of line keys.

The runs are Parquet tables of (key, docs, last_id): how many documents hold a line and the
largest id among them. Each batch of documents is joined to the runs of earlier batches, loses
the lines that are held often enough, and adds one run of level 0, sorted by key. When a level
has as many runs as fit, they are merged into one run of the next level. Runs in a folder that
is named can be opened again by later sessions.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import run_folder
from zonecast.llm.columns import unused_name
from zonecast.llm.components import stored

LEAST_CHARS = 20
LEAST_DOCS = 3
RUNS_PER_LEVEL = 4
WHITE = " \t\n\v\f\r"
_RUN = "key binary, docs long, last_id long"


def line_key(line: str) -> bytes | None:
    """A digest of a line without white space at its ends and with A-Z in lower case.

    None for lines of fewer than LEAST_CHARS characters, which are never removed.
    """
    line = line.strip(WHITE)
    if len(line) < LEAST_CHARS:
        return None
    return hashlib.blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _line_keys(texts: pa.Array) -> pa.Array:
    return pa.array([list({key for line in (text or "").split("\n") if (key := line_key(line))})
                     for text in texts.to_pylist()], pa.list_(pa.binary()))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())]))
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept, total, gone = [], [], []
    for text, keys in zip(texts.to_pylist(), dropped.to_pylist()):
        lines = (text or "").split("\n")
        rest = lines
        if keys:
            keys = set(keys)
            rest = [line for line in lines if line_key(line) not in keys]
        kept.append("\n".join(rest))
        total.append(len(lines))
        gone.append(len(lines) - len(rest))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, id): each long line of each document once."""
    return docs.select(F.explode(_line_keys(text_col)).alias("key"), F.col(id_col).cast("long").alias("id"))


class LineRuns:
    """The runs in a folder of their own, which may hold runs of earlier sessions.

    Only whole runs count. A merged run takes in all runs of the level below with smaller numbers.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_folder(spark, "line-runs")
        found = sorted(self._whole_runs())
        self.written = 1 + max((number for _, number in found), default=-1)
        self.levels: list[list[str]] = [[] for _ in range(1 + max((level for level, _ in found), default=0))]
        for level, number in found:
            if not any(above == level + 1 and later > number for above, later in found):
                self.levels[level].append(self._path(level, number))

    def _path(self, level: int, number: int) -> str:
        return f"{self.folder}/level={level}/run={number}"

    def _whole_runs(self) -> list[tuple[int, int]]:
        """(level, number) of the runs in the folder whose writing has ended."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/level=*/run=*/_SUCCESS")
        system = marks.getFileSystem(self.spark._jsc.hadoopConfiguration())
        parts = [str(status.getPath()).split("/") for status in system.globStatus(marks) or []]
        return [(int(path[-3].removeprefix("level=")), int(path[-2].removeprefix("run="))) for path in parts]

    def _read(self, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(_RUN).parquet(*paths)
        return self.spark.sql("SELECT binary('') AS key, 0L AS docs, 0L AS last_id WHERE false")

    def _write(self, run: DataFrame, level: int) -> str:
        path = self._path(level, self.written)
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        self.levels[level].append(path)
        return path

    def add(self, lines: DataFrame) -> DataFrame:
        """Add the lines (key, id) of a batch of new documents as a run, which is returned.

        Levels that are full are merged. Documents that are added twice count twice.
        """
        own = self._write(lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("id").alias("last_id")), 0)
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            if level + 1 == len(self.levels):
                self.levels.append([])
            full, self.levels[level] = self.levels[level], []
            self._write(merged(self._read(full)), level + 1)
            level += 1
        return self._read([own])

    def held(self, least_docs: int = LEAST_DOCS) -> DataFrame:
        """(key, docs, last_id) of the lines that at least so many documents hold, over all runs."""
        paths = [path for level in self.levels for path in level]
        runs = self._read(paths)
        return (runs if len(paths) < 2 else merged(runs)).where(F.col("docs") >= least_docs)


def merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_docs: int = LEAST_DOCS, n_lines_col: str | None = None,
                        n_dropped_col: str | None = None, runs: LineRuns | None = None) -> DataFrame:
    """``docs`` with texts that lost every line at least ``least_docs`` documents hold.

    The document of the largest id that holds a line keeps it, as often as it stands there.
    With ``runs``, ``docs`` are a new batch: documents of earlier batches count too, a line that
    one of them holds is kept there and not in the batch, and the batch joins the runs.

    Lines are split at newlines and compared without white space at their ends and without
    regard to the case of A-Z; lines of fewer than 20 characters always stay. ``id`` must be a
    unique whole number. Null and empty texts are one empty line and become empty. All other
    columns stay; the counts of lines before, and of lines dropped, come as further columns,
    replacing others of the names given, if names are given.
    """
    runs = runs or LineRuns(docs.sparkSession)
    lines = stored(document_lines(docs, id_col, text_col), "lines")
    earlier = runs.held(1).select("key", F.col("docs").alias("earlier_docs"))
    repeated = (runs.add(lines).join(earlier, "key", "left")
                .where(F.col("docs") + F.coalesce("earlier_docs", F.lit(0)) >= least_docs)
                .select("key", F.when(F.col("earlier_docs").isNull(), F.col("last_id")).alias("keeper")))
    line_id, keys, result = (unused_name(docs, name) for name in ("line_id", "line_keys", "line_result"))
    gone = (lines.join(repeated, "key").where("keeper IS NULL OR id < keeper")
            .groupBy(F.col("id").alias(line_id)).agg(F.collect_list("key").alias(keys)))
    columns = docs.columns
    cleaned = (docs.join(gone, F.col(id_col) == F.col(line_id), "left")
               .withColumn(result, _without_lines(text_col, keys))
               .withColumn(text_col, F.col(f"{result}.text")))
    counts = [F.col(f"{result}.{source}").alias(name)
              for source, name in (("n_lines", n_lines_col), ("n_dropped", n_dropped_col)) if name]
    return cleaned.select(*[c for c in columns if c not in (n_lines_col, n_dropped_col)], *counts)
