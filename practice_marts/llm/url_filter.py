"""Allow or block URLs using rules that tasks look up in a sorted array of digests.

Spark hashes and sorts the rules. The result is stored in files that every executor memory-maps,
so a list of many millions of rules is paged in on demand and shared by all of the executor's tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.llm.blocks import (
    lengths_to_offsets,
    offsets_to_run_ids,
    map_blocks,
    strings,
)
from practice_marts.llm.columns import sanitize_text, with_struct_fields
from practice_marts.llm.mapped import distribute_file, serialize_table, map_file
from practice_marts.session import materialize

ALLOW, BLOCK = "allow", "block"

# The seed used by Spark's xxhash64. Lookups in tasks must use the same one.
_SEED = 42
# Per-entry overhead in an index file, excluding the key and path lengths.
_ENTRY_BYTES = 32
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches userinfo before the hostname, and a trailing dot or port after it.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?:[0-9]*+\z|\.\z"
_DECISION_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class RuleIndex:
    """A handle to a sharded rule index. File ``i`` holds entries with ``digest % len(files) == i``.

    An entry's key is a host followed by a path. Each host also has an entry without a path that
    lists the path lengths of its rules, so only URL prefixes of those lengths need to be looked up.
    """

    files: tuple[str, ...]
    longest_host: int
    digest_mask: int

    @classmethod
    def build(
        cls, rules: DataFrame, file_bytes: int = 2**26, digest_bits: int = 64
    ) -> RuleIndex:
        """Build an index from ``rules`` with ``host``, ``path`` and ``verdict`` (allow or block).

        A null path matches every path, and a missing leading slash is added. Rules with no host or
        an unknown verdict are ignored. When rules conflict, block takes precedence. The index is
        sized and then collected one shard of about ``file_bytes`` at a time. Lowering
        ``digest_bits`` causes more hash collisions but never changes the result.
        """
        mask = -1 if digest_bits == 64 else 2**digest_bits - 1
        digest = F.xxhash64("key").bitwiseAND(mask)
        entries = materialize(
            _build_index_entries(rules).withColumn("digest", digest), "url-rules"
        )
        entry_bytes = F.octet_length("key") + 4 * F.size("path_lengths") + _ENTRY_BYTES
        total_bytes, max_host_length = entries.agg(
            F.sum(entry_bytes), F.max("host_length")
        ).first()
        num_shards = max(1, math.ceil((total_bytes or 0) / file_bytes))
        files = tuple(
            _distribute_index(
                entries.filter(F.pmod("digest", F.lit(num_shards)) == shard).orderBy(
                    "digest"
                )
            )
            for shard in range(num_shards)
        )
        return cls(files, max_host_length or 0, mask)

    def find(self, keys: list[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield (position in ``keys``, ``column`` value) for each key found. Runs inside a task."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = (
            np.fromiter(hashes, np.uint64, len(keys)).view(np.int64) & self.digest_mask
        )
        lookup_keys = pa.array(keys, pa.string())
        shards = digests % len(self.files)
        for shard in np.unique(shards):
            if (batch := map_file(self.files[shard])) is not None:
                key_indices = np.flatnonzero(shards == shard)
                probes, slots = _match_digests(
                    batch["digest"].to_numpy(), digests[key_indices]
                )
                is_match = pc.equal(
                    batch["key"].take(slots), lookup_keys.take(key_indices[probes])
                )
                match_mask = is_match.to_numpy(zero_copy_only=False)
                values = batch[column].take(slots[match_mask]).to_pylist()
                yield from zip(key_indices[probes[match_mask]].tolist(), values)


def apply_url_rules(
    pages: DataFrame,
    index: RuleIndex,
    default: str = ALLOW,
    host_as_written: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule wins, with ties going to the longer host. If no rule matches, ``rule`` is null and
    the verdict is ``default``. The host is the text between ``://`` and the path, with ASCII letters
    lowercased. Unless ``host_as_written`` is set, userinfo, port and trailing dot are stripped so
    they can't be used to bypass a rule. A null or empty URL, or one without ``://``, has an empty
    host and path.

    URLs are never truncated and rows are evaluated independently, so duplicates are preserved and
    empty input gives empty output. The four output columns replace any input columns of the same
    name; all others pass through.
    """

    def evaluate_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        decisions = [(None, default)] * len(hosts)
        for row, rule, verdict in _find_matching_rules(
            index, strings(hosts), strings(paths)
        ):
            decisions[row] = rule, verdict
        return pa.array(decisions, _DECISION_TYPE)

    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = host if host_as_written else F.regexp_replace(host, _HOST_STRIP_PATTERN, "")
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    return with_struct_fields(
        parsed, map_blocks(evaluate_rules, _DECISION_TYPE, "host", F.col("path"))
    )


def _find_matching_rules(
    index: RuleIndex, hosts: list[str], paths: list[str]
) -> list[tuple[int, str, str]]:
    """Return every match as (row, rule, verdict), in ascending order of precedence."""
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _domain_suffixes(host, index.longest_host)
    ]
    probes = []
    for position, lengths in index.find(
        [domain for _, domain in domains], "path_lengths"
    ):
        row, domain = domains[position]
        path = paths[row]
        probes += [
            (row, domain, domain + path[:size]) for size in lengths if size <= len(path)
        ]
    probes.sort(key=lambda probe: (len(probe[2]), len(probe[1])))
    matches = sorted(index.find([key for _, _, key in probes], "verdict"))
    return [
        (probes[position][0], probes[position][2], verdict)
        for position, verdict in matches
    ]


def _domain_suffixes(host: str, max_length: int) -> list[str]:
    """Return ``host`` and its parent domains, excluding any longer than ``max_length``."""
    labels = f".{host}"[-max_length - 1 :].split(".")[1:]
    return [".".join(labels[start:]) for start in range(len(labels))]


def _match_digests(
    sorted_digests: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``digests`` and ``sorted_digests`` of every pair of equal values."""
    starts = np.searchsorted(sorted_digests, digests, "left")
    offsets = lengths_to_offsets(
        np.searchsorted(sorted_digests, digests, "right") - starts
    )
    probes = offsets_to_run_ids(offsets)
    return probes, starts[probes] + np.arange(len(probes)) - offsets[probes]


def _build_index_entries(rules: DataFrame) -> DataFrame:
    valid_rules = rules.select(
        _lower_ascii(sanitize_text("host")).alias("host"),
        F.regexp_replace(sanitize_text("path"), "^(?=[^/])", "/").alias("path"),
        "verdict",
    ).filter(F.col("host").rlike(r"^[^/]+\z") & F.col("verdict").isin(ALLOW, BLOCK))
    rule_entries = valid_rules.select(F.concat("host", "path").alias("key"), "verdict")
    host_entries = valid_rules.select(
        F.col("host").alias("key"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
    )
    return (
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("path_lengths"),
            F.max("host_length").alias("host_length"),
        )
    )


def _distribute_index(entries: DataFrame) -> str:
    content = serialize_table(entries.drop("host_length").toArrow())
    return distribute_file(entries.sparkSession, "url-digests", content)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _LETTERS.upper(), _LETTERS)
