"""URL allowlists and blocklists, stored as sorted digest arrays that executors memory-map.

A list of many millions of rules uses no Python worker heap, since all workers on a node share the
mapped pages, and classifying URLs needs no shuffle. A URL's domains are looked up first. Each match
returns the path lengths of that domain's rules, and only path prefixes of those lengths are probed.
"""

from bisect import bisect
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.llm.storage import stored, workspace
from tillstock.llm.words import lower_ascii
from tillstock.llm.workers import distribute_package
from tillstock.operators.joins import null_safe_join
from tillstock.runtime import files
from tillstock.runtime.scratch import create_scratch_folder

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# An entry's key is either a rule or a domain with this prefix. No rule starts with the prefix.
_DOMAIN_MARK = "/"
# The seed of Spark's xxhash64.
_SPARK_SEED = 42


@dataclass(frozen=True)
class RuleIndex:
    """A rule list's materialised ``entries`` and ``shards`` (None if too large to distribute)."""

    entries: DataFrame
    most_labels: int
    shards: "Shards | None"


@dataclass(frozen=True)
class Shards:
    """Index files distributed to every node, each containing a sorted array of digests."""

    file_names: tuple[str, ...]
    count: int
    digest_bits: int

    def look_up(self, keys: list[str], column: str) -> dict[str, object]:
        """Return the value of ``column`` for each key found in the index."""
        hashes = [xxhash.xxh64_intdigest(key.encode(), _SPARK_SEED) for key in keys]
        digests = np.array(hashes, np.uint64).view(np.int64) >> 64 - self.digest_bits
        order = (digests % self.count).argsort()
        key_array = pa.array(keys, pa.string())
        result = {}
        shard_ids, starts = np.unique(digests[order] % self.count, return_index=True)
        shards_by_id = _memory_map_shards(self.file_names)
        for shard_id, span in zip(
            shard_ids, pairwise([*starts, len(keys)]), strict=True
        ):
            if (shard := shards_by_id.get(shard_id)) is not None:
                key_indices = order[slice(*span)]
                positions = _probe_shard(
                    shard, digests[key_indices], key_array.take(key_indices)
                )
                matches = shard.select(["key", column]).take(positions[positions >= 0])
                result.update(zip(*matches.to_pydict().values(), strict=True))
        return result


def extract_host(url: Column) -> Column:
    """Extract the host: from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def path_of(url: Column) -> Column:
    """Extract the path: everything after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def build_index(
    rules: DataFrame,
    rules_per_shard: int = 1 << 20,
    digest_bits: int = 64,
    max_shipped_bytes: int = 1 << 32,
) -> RuleIndex:
    """Build an index of ``host, path, verdict`` rows, valid for the lifetime of the application.

    Executors sort and write the shards. Spark distributes them to every node if they total at most
    ``max_shipped_bytes``; a larger list is joined to the URLs instead, with the same result.

    A null path is treated as empty and matches all paths. Rules that can never match (no host, a
    host containing ``/``, or a non-empty path without a leading ``/``) are dropped. If a rule has
    both verdicts, block takes precedence.
    """
    spark = rules.sparkSession
    valid_rules = rules.select(
        lower_ascii(F.col("host")).alias("host"),
        F.expr("nvl(path, '') as path"),
        "verdict",
    ).where("host <> '' and not contains(host, '/') and left(path, 1) in ('', '/')")
    with workspace(spark, "url-rule-list") as store:
        valid_rules = store(valid_rules)
        stats = valid_rules.agg(
            F.count("*").alias("n_rules"),
            F.expr(
                f"count_if(nvl(verdict, '') not in ('{ALLOW}', '{BLOCK}')) as n_unclear"
            ),
            F.expr("nvl(max(size(split(host, '[.]'))), 1) as most_labels"),
        ).first()
        if stats.n_unclear:
            raise ValueError(f"{stats.n_unclear} rules neither {ALLOW} nor {BLOCK}")
        rule_rows = valid_rules.groupBy(F.concat("host", "path").alias("key")).agg(
            F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
        )
        domain_rows = valid_rules.groupBy(
            F.concat(F.lit(_DOMAIN_MARK), "host").alias("key")
        ).agg(F.expr("sort_array(collect_set(length(path))) as lengths"))
        entries = stored(rule_rows.unionByName(domain_rows, allowMissingColumns=True))
    n_shards = stats.n_rules // rules_per_shard + 1
    shards = _distribute_shards(entries, n_shards, digest_bits, max_shipped_bytes)
    return RuleIndex(entries, stats.most_labels, shards)


def _distribute_shards(
    entries: DataFrame, count: int, bits: int, max_bytes: int
) -> Shards | None:
    spark = entries.sparkSession
    distribute_package(spark)
    folder = f"{create_scratch_folder(spark, 'url-rules')}/shards"
    digest = F.shiftright(F.xxhash64("key"), 64 - bits)
    hashed = entries.withColumns(
        {"digest": digest, "shard": F.pmod(digest, F.lit(count))}
    )
    shards = hashed.groupBy("shard").applyInArrow(_serialise_shard, "content binary")
    # The text writer preserves a value's raw bytes and uses the standard commit protocol.
    raw = shards.select(F.col("content").cast("string"))
    raw.write.options(maxRecordsPerFile=1, compression="none").text(folder)

    sizes = {name: size for name, size in files.sizes(spark, folder).items() if size}
    if sum(sizes.values()) > max_bytes:
        return None
    for name in sizes:
        fs, hadoop_path = files.resolve_hadoop_path(spark, f"{folder}/{name}")
        spark.sparkContext.addFile(fs.makeQualified(hadoop_path).toString())
    return Shards(tuple(sizes), count, bits)


def _serialise_shard(entries: pa.Table) -> pa.Table:
    """Serialise entries, sorted by digest, as one Arrow IPC stream that allows zero-copy reads."""
    ordered = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    ordered = ordered.replace_schema_metadata({"shard": str(entries["shard"][0])})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, ordered.schema) as writer:
        writer.write_table(ordered)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add ``host, path, rule, verdict`` to rows with a ``url``, replacing columns of those names.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins, with ties broken by the longer host. If no rule matches, ``rule`` is null and
    the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path, and
    long URLs are never truncated. Rows are classified independently, so duplicates are preserved
    and empty input gives empty output.
    """
    urls = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": path_of(F.col("url"))}
    )
    matched = (
        _match_by_shard_lookup(urls, index)
        if index.shards
        else _match_by_join(urls, index)
    )
    is_blocked = F.col("rule")["blocks"]
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return matched.withColumns({"rule": F.col("rule")["key"], "verdict": verdict})


def _match_by_shard_lookup(urls: DataFrame, index: RuleIndex) -> DataFrame:
    distribute_package(urls.sparkSession)
    shards = index.shards
    max_labels = index.most_labels

    @F.arrow_udf("key string, blocks boolean")
    def match_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _find_longest_match(
            hosts.to_pylist(), paths.to_pylist(), shards, max_labels
        )

    return urls.withColumn("rule", match_rule("host", "path"))


def _find_longest_match(
    hosts: list[str], paths: list[str], shards: Shards, max_labels: int
) -> pa.StructArray:
    domains = {host: _candidate_domains(host, max_labels) for host in set(hosts)}
    domain_keys = {
        _DOMAIN_MARK + domain for suffixes in domains.values() for domain in suffixes
    }
    lengths = shards.look_up(list(domain_keys), "lengths")
    matches = {
        host: [
            (d, lengths[_DOMAIN_MARK + d])
            for d in suffixes
            if _DOMAIN_MARK + d in lengths
        ]
        for host, suffixes in domains.items()
    }
    candidates = [
        [
            d + path[:n]
            for d, sizes in matches[host]
            for n in sizes[: bisect(sizes, len(path))]
        ]
        for host, path in zip(hosts, paths, strict=True)
    ]
    blocks = shards.look_up(list(set().union(*candidates)), "blocks")
    best = [
        max(filter(blocks.__contains__, keys), key=len, default=None)
        for keys in candidates
    ]
    columns = pa.array(best, pa.string()), pa.array(map(blocks.get, best), pa.bool_())
    return pa.StructArray.from_arrays(columns, ["key", "blocks"])


def _candidate_domains(host: str, max_labels: int) -> list[str]:
    """Return the host's domain suffixes of at most ``max_labels`` labels, longest first."""
    labels = host.rsplit(".", max_labels)[-max_labels:]
    return [".".join(labels[start:]) for start in range(len(labels))]


def _match_by_join(urls: DataFrame, index: RuleIndex) -> DataFrame:
    """Run the domain and rule lookups as joins, once per distinct host and path."""
    n_labels = f"least(size(split(host, '[.]')), {index.most_labels})"
    domains = f"transform(sequence(1, {n_labels}), n -> substring_index(host, '.', -n))"
    probes = (
        urls.select("host", "path")
        .distinct()
        .selectExpr("*", f"explode({domains}) as domain")
    )
    probes = probes.withColumn("key", F.concat(F.lit(_DOMAIN_MARK), "domain"))
    candidates = (
        null_safe_join(probes, index.entries.select("key", "lengths"), ["key"], "inner")
        .selectExpr("*", "explode(filter(lengths, n -> n <= length(path))) as n")
        .selectExpr("host", "path", "n", "domain || left(path, n) as key")
    )
    longest_matches = (
        null_safe_join(
            candidates, index.entries.select("key", "blocks"), ["key"], "inner"
        )
        .groupBy("host", "path")
        .agg(F.expr("max_by(struct(key, blocks), struct(length(key), -n)) as rule"))
    )
    return null_safe_join(urls.drop("rule"), longest_matches, ["host", "path"], "left")


@lru_cache(maxsize=4)
def _memory_map_shards(file_names: tuple[str, ...]) -> dict[int, pa.RecordBatch]:
    readers = [
        pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))) for name in file_names
    ]
    return {
        int(reader.schema.metadata[b"shard"]): reader.read_next_batch()
        for reader in readers
    }


def _probe_shard(
    shard: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> np.ndarray:
    """Return each key's row index in the shard, or -1. Compare keys to resolve hash collisions."""
    shard_digests = shard["digest"].to_numpy()
    positions = np.full(len(digests), -1)
    cursor = shard_digests.searchsorted(digests, "left")
    end = shard_digests.searchsorted(digests, "right")
    while (pending := np.flatnonzero(cursor < end)).size:
        is_match = pc.equal(shard["key"].take(cursor[pending]), keys.take(pending))
        matched = pending[is_match.to_numpy(zero_copy_only=False)]
        positions[matched] = cursor[matched]
        cursor[pending] += 1
    return positions
