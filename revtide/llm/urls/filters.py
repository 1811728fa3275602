"""URL filtering by allow and block rules on hosts and paths, and by keywords in the hostname."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.batches import Columns, sanitize_text, with_computed_columns
from revtide.llm.urls.digest_array import ABSENT, MAX_INDEX_BYTES, DigestArray

# Hostname keywords that indicate gambling, adult content, spam or advertising.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_ALLOW, _BLOCK = 1, 2
_URL_PATTERN = r"(?s)^(?:.*?://(?P<host>[^/?#]*)(?P<path>[^?#]*))?"
_HOST_WORD_PATTERN = re.compile("[a-z]+")
# Neither prefix can occur in a host or path, so prefixed keys never collide with rule keys.
_HAS_RULES, _WORD = "#", "?"


@dataclass(frozen=True)
class UrlFilter:
    index: DigestArray
    longest_host: int
    path_lengths: tuple[int, ...]

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
        max_bytes: int = MAX_INDEX_BYTES,
    ) -> "UrlFilter":
        """Index (host, path, verdict) rules, where the verdict is ``allow`` or ``block``.

        A null path is treated as empty and matches every path. Rules without a host or a valid
        verdict, or with a query or fragment, are ignored. Conflicting verdicts resolve to block.
        """
        upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        verdict = F.col("verdict")
        rules = rules.select(
            F.translate(sanitize_text("host"), upper, upper.lower()).alias("host"),
            sanitize_text("path").alias("path"),
            F.when(verdict == "allow", _ALLOW)
            .when(verdict == "block", _BLOCK)
            .alias("code"),
        ).filter(
            "code IS NOT NULL AND host RLIKE '^[^/?#]+$' AND path RLIKE '^(/[^?#]*)?$'"
        )
        word_keys = F.lit([_WORD + word for word in blocked_words]).cast(
            "array<string>"
        )
        entries = (
            rules.select(F.concat("host", "path").alias("key"), "code")
            .union(rules.select(F.concat(F.lit(_HAS_RULES), "host"), "code"))
            .union(
                rules.sparkSession.range(0, 1, 1, 1).select(
                    F.explode(word_keys), F.lit(_BLOCK)
                )
            )
        )
        max_host_length, path_lengths = rules.agg(
            F.max(F.length("host")), F.collect_set(F.length("path"))
        ).first()
        return cls(
            DigestArray.build(entries, max_bytes),
            max_host_length or 0,
            tuple(path_lengths),
        )

    def judge(self, urls: pa.Array) -> Columns:
        parts = pc.extract_regex(urls, _URL_PATTERN)
        hosts = pc.ascii_lower(parts.field("host")).to_pylist()
        paths = parts.field("path").to_pylist()
        rules, codes = self._longest_rules(hosts, paths)
        flagged_hosts = self._hosts_with_blocked_word(set(hosts))
        blocked = (
            code == _BLOCK or code == ABSENT and host in flagged_hosts
            for code, host in zip(codes, hosts, strict=True)
        )
        verdicts = ["block" if is_blocked else "allow" for is_blocked in blocked]
        return {"host": hosts, "path": paths, "rule": rules, "verdict": verdicts}

    def _longest_rules(
        self, hosts: list[str], paths: list[str]
    ) -> tuple[list, list[int]]:
        """Return the longest matching rule and its code for each URL.

        Path prefixes are looked up only for domains with rules, and only at known rule lengths.
        """
        domains_by_host = self._domains_with_rules(set(hosts))
        candidates = [
            (row, domain + path[:length])
            for row, (host, path) in enumerate(zip(hosts, paths, strict=True))
            for domain in domains_by_host.get(host, ())
            for length in self.path_lengths
            if length <= len(path)
        ]
        candidate_codes = self.index.probe([key for _, key in candidates]).tolist()
        rules = [None] * len(hosts)
        codes = [ABSENT] * len(hosts)
        for (row, rule), code in compress(
            zip(candidates, candidate_codes, strict=True), candidate_codes
        ):
            if len(rule) > len(rules[row] or ""):
                rules[row], codes[row] = rule, code
        return rules, codes

    def _domains_with_rules(self, hosts: set[str]) -> dict[str, list[str]]:
        candidates = [
            (host, domain) for host in hosts for domain in self._domains(host)
        ]
        domains_by_host = {}
        for host, domain in compress(
            candidates, self.index.probe([_HAS_RULES + d for _, d in candidates])
        ):
            domains_by_host.setdefault(host, []).append(domain)
        return domains_by_host

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the host and parent domains of at most ``longest_host`` characters, longest first."""
        suffix = f".{host}"[-self.longest_host - 1 :]
        return (
            suffix[pos + 1 :]
            for pos, character in enumerate(suffix)
            if character == "."
        )

    def _hosts_with_blocked_word(self, hosts: set[str]) -> set[str]:
        candidates = [
            (host, _WORD + word)
            for host in hosts
            for word in _HOST_WORD_PATTERN.findall(host)
        ]
        return {
            host
            for host, _ in compress(
                candidates, self.index.probe([key for _, key in candidates])
            )
        }


def judge_urls(
    pages: DataFrame, url_filter: UrlFilter, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule`` and ``verdict``, without a shuffle.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path runs from there to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match takes precedence, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the URL is allowed unless its host contains a blocked word.
    """
    schema = "host string, path string, rule string, verdict string"
    return with_computed_columns(
        pages, sanitize_text(url_column), schema, url_filter.judge, slice_bytes=1 << 18
    )
