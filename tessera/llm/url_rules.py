"""URL filtering by nested prefix rules, as a range join over sorted keys.

A host is written back to front (``com.example.www``) and joined with the
path, so all URLs under a rule form one interval of the sorted keys.
URLs and rules are sorted together; one sweep over each sorted partition keeps the stack of
rules whose interval is open, innermost on top.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_key(host: Column, path: Column) -> Column:
    """Host labels back to front, then the path: every URL below a rule starts with the rule's key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), path)


def host_and_parents(host: Column) -> Column:
    """The host and all domains above it, as an array."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )


def _sweep(
    batches: Iterator[pa.RecordBatch], opening: dict[int, list[str]], rules_only: bool
) -> Iterator[tuple[int, list, list[str], str | None]]:
    """For each batch of one partition: partition, innermost rule of each row, open rules, first key."""
    stack: list[str] | None = None
    first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column("part")[0].as_py()
        keys, kinds = batch.column("key").to_pylist(), batch.column("is_rule").to_pylist()
        if stack is None:
            stack, first = list(opening.get(part, [])), keys[0]
        found = []
        for key, is_rule in zip(keys, kinds, strict=True):
            while stack and not key.startswith(stack[-1]):
                stack.pop()
            if is_rule:
                if not stack or stack[-1] != key:
                    stack.append(key)
            if not rules_only:
                found.append(stack[-1] if stack else None)
        yield part, found, stack, first


def longest_rule(keyed: DataFrame, rules: DataFrame) -> DataFrame:
    """``[id, rule_key]``: for each ``[id, key]`` the longest ``key`` of ``rules`` that it starts with, if any.

    Rules and keys are range-partitioned and sorted together, equal keys
    by id, so that one frequent key is spread over many tasks. A partition begins with the rules that are
    still open from earlier ones: each partition reports those it leaves open, at most as many as a key has characters.
    """
    spark = keyed.sparkSession
    ensure_checkpoint_dir(spark)
    marks = rules.select(F.lit(None).cast("long").alias("id"), "key", F.lit(True).alias("is_rule"))
    both = keyed.select("id", "key", F.lit(False).alias("is_rule")).unionByName(marks)
    order = [F.col("key"), F.col("is_rule").desc(), F.col("id")]
    placed = both.orderBy(*order).withColumn("part", F.spark_partition_id()).checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for last in _sweep(batches, {}, rules_only=True):
            pass
        if last is not None:
            part, _, stack, first = last
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "open": stack}], schema=kept_open)

    kept_open = pa.schema([("part", pa.int32()), ("first", pa.string()), ("open", pa.list_(pa.string()))])
    reports = placed.mapInArrow(ends, "part int, first string, open array<string>").collect()
    opening, still = {}, []
    for report in sorted(reports, key=lambda r: r["part"]):
        opening[report["part"]] = still = [r for r in still if report["first"].startswith(r)]
        still = still + [r for r in report["open"] if r not in still]
    shared = spark.sparkContext.broadcast(opening)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids.append(batch)
                yield batch

        ids: list[pa.RecordBatch] = []
        for _, found, _, _ in _sweep(kept(), shared.value, rules_only=False):
            batch = ids[-1]
            ids.clear()
            table = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string())], ["id", "rule_key"])
            yield table.filter(pa.compute.is_valid(table.column("id")))

    return placed.mapInArrow(matched, "id long, rule_key string")


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages by their ``url``.

    ``rules`` are (verdict, host, path). A rule fits its host and every
    subdomain where the path starts with the rule's; the longest rule wins, ``rule`` is null
    without one. A page without any rule gets ``default``, or ``block`` if its URL names no host. Repeated
    and null URLs are judged like any other; columns of the same names are replaced.
    """
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    named = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    listed = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    keyed_rules = listed.select(
        "verdict", "host", "path", canonical_key(F.col("host"), F.col("path")).alias("rule_key")
    ).dropDuplicates(["rule_key"])

    # Equal addresses are judged once. A rule of a parent domain applies by the address's own path,
    # so an address is looked up under each of its domains that has rules.
    addresses = named.select("host", "path").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    domains = addresses.select("id", "path", F.explode(host_and_parents(F.col("host"))).alias("domain"))
    ruled = domains.join(listed.select(F.col("host").alias("domain")).distinct(), "domain")
    keyed = ruled.select("id", canonical_key(F.col("domain"), F.col("path")).alias("key"))
    found = longest_rule(keyed, keyed_rules.select(F.col("rule_key").alias("key"))).join(keyed_rules, "rule_key")
    name = F.concat("host", "path")
    best = found.groupBy("id").agg(F.max(F.struct(F.length(name), F.length("host"), name.alias("rule"), "verdict")).alias("w"))
    verdicts = addresses.join(best, "id", "left").select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "w.rule", "w.verdict"
    )
    joined = named.join(verdicts, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")))
    otherwise = F.when(F.col("host") == "", "block").otherwise(default)
    return joined.select(*kept, "host", "path", "rule", F.coalesce("verdict", otherwise).alias("verdict"))


def page_urls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[page_id, host, path, rule, verdict]`` of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judged_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
