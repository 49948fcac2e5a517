"""URL rules: hundreds of wildcard patterns tried on each address at once.

All patterns are laid side by side in a row of bits. A bit is set while its pattern's symbols so far
match the address. One shift and two masks per character advance every pattern, whatever their
number, and many addresses advance together as rows of a numpy array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage, words

ALLOW, BLOCK = "allow", "block"

#: Verdict, host and start of the path. A rule holds for the host and all its subdomains; the longest one decides.
SITE_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

#: Addresses without useful text, blocked where no site rule fits. They start with a dot before the host. ``*`` is any run
#: of characters, within the host if it stands there; ``?`` is any character but a slash.
BLOCKED_GLOBS = """
.*casino*/* .*poker*/* .*gambling*/* .*betting*/* .*jackpot*/* .*slots*/* .*lottery*/*
.*porn*/* .*xxx*/* .*escort*/* .*camgirl*/* .*hentai*/* .*nudes*/*
.*pills*/* .*viagra*/* .*cialis*/* .*pharmacy-online*/* .*weight-loss*/*
.*spam*/* .*payday*loan*/* .*replica-watch*/* .*free-download*/* .*crack*serial*/* .*torrent*/* .*warez*/* .*clickbait*/*
.*link-farm*/* .*seo-links*/* .ads.*/* .*.ads.*/* .adserver.*/* .*.adserver.*/* .*.doubleclick.*/* .tracker.*/* .*.tracker.*/*
.*/login .*/login/* .*/login.???* .*/signin* .*/signup* .*/register .*/register/* .*/logout* .*/password-reset*
.*/cart .*/cart/* .*/checkout* .*/wishlist* .*/my-account* .*/wp-admin/* .*/wp-login.php .*/xmlrpc.php .*/cgi-bin/*
.*/search .*/search/* .*/tag/*/page/* .*/calendar/????-??* .*/print/* .*/feed .*/feed/ .*/rss.xml .*/sitemap*.xml .*/robots.txt
.*/*.jpg .*/*.jpeg .*/*.png .*/*.gif .*/*.webp .*/*.svg .*/*.ico .*/*.mp3 .*/*.mp4 .*/*.avi .*/*.mov .*/*.wav .*/*.css .*/*.js
.*/*.zip .*/*.gz .*/*.rar .*/*.7z .*/*.tar .*/*.exe .*/*.msi .*/*.dmg .*/*.apk .*/*.iso .*/*.jar .*/*.bin .*/*.woff .*/*.woff2
""".split()


class Pattern(NamedTuple):
    """A glob as symbols (a byte, or None for any character but a slash) and the runs allowed after each."""

    symbols: list[int | None]
    runs: list[str]


def parsed(glob: str) -> Pattern:
    """Split ``glob`` into symbols. ``runs[k]`` says what may stand between symbols k and k + 1: nothing, "host" or "any"."""
    symbols, runs, path = [], [""], False
    for byte in glob.encode():
        if byte == ord("*"):
            runs[-1] = "any" if path else "host"
            continue
        path = path or byte == ord("/")
        symbols.append(None if byte == ord("?") else byte)
        runs.append("")
    return Pattern(symbols, runs)


class Automaton:
    """Bit-parallel matching of many globs, bits packed into as many 64-bit words as they need."""

    def __init__(self, globs: Sequence[str]):
        patterns = [parsed(glob) for glob in globs]
        lengths = np.array([len(p.runs) for p in patterns], np.int64)
        size, starts = int(lengths.sum()), np.cumsum(lengths) - lengths
        self.last = starts + lengths - 1
        enter, stay = np.zeros((256, size), bool), np.zeros((256, size), bool)
        slash, following = ord("/"), np.arange(256) & 0xC0 == 0x80  # the bytes that continue a character
        for first, pattern in zip(starts, patterns):
            for k, run in enumerate(pattern.runs):
                stay[:, first + k] = run != ""
                stay[slash, first + k] = run == "any"
                if k and pattern.symbols[k - 1] is None:
                    enter[:, first + k], enter[slash, first + k] = ~following, False
                    stay[following, first + k] = True
                elif k:
                    enter[pattern.symbols[k - 1], first + k] = True
        begin = np.zeros((1, size), bool)
        begin[0, starts] = True
        self.enter, self.stay, self.begin = _packed(enter), _packed(stay), _packed(begin)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which globs (columns) fit which texts (rows) as a whole."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")  # texts that end drop off the end of the array
        at, alive = offsets[:-1][order], len(order) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        state = np.repeat(self.begin, len(order), axis=0)
        for step, n in enumerate(alive):
            now, symbol = state[:n], data[at[:n] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.enter[symbol] | now & self.stay[symbol]
        fits = np.empty((len(order), len(self.last)), bool)
        fits[order] = state[:, self.last >> 6] >> (self.last & 63).astype(np.uint64) & np.uint64(1)
        return fits


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words, the first boolean in the lowest bit."""
    wide = np.zeros((len(bits), -(-max(bits.shape[1], 1) // 64) * 64), bool)
    wide[:, :bits.shape[1]] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u8")


def judged(pages: DataFrame, site_rules: Sequence[tuple[str, str, str]] = SITE_RULES, blocked: Sequence[str] = BLOCKED_GLOBS,
           identifier: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every address by the longest site rule that fits, else by ``blocked``, else allow it.

    Returns a row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the site rule, or null), ``verdict`` and ``glob`` (the first
    blocked glob that fits, whatever the verdict). An address that is null or has no ``://`` has an empty host and
    path, fits no rule and is allowed. Equally long rules decide in the order given; rows are judged one by one,
    so repeated ones agree. Time and memory follow the longest address.
    """
    rules = sorted(site_rules, key=lambda rule: -len(rule[1] + rule[2]))
    names = pa.array([host + path for _, host, path in rules] + [None], pa.string())
    verdicts = np.array([verdict for verdict, _, _ in rules] + [""], object)
    listed = pa.array([*blocked, None], pa.string())
    globs = [f".{start}{host}{path}*" for _, host, path in rules for start in ("", "*.")] + list(blocked)

    def first(fits: np.ndarray) -> np.ndarray:
        """The first column that fits, or the number of columns."""
        return np.argmax(np.column_stack([fits, np.ones(len(fits), bool)]), axis=1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(globs)
        for batch in batches:
            for a, b, data, offsets in words.text_slices(batch.column(3)):
                fits = automaton.matches(data, offsets)
                site = fits[:, :2 * len(rules)].reshape(b - a, len(rules), 2).any(axis=2)
                rule, glob = first(site), first(fits[:, 2 * len(rules):])
                own = np.where(glob < len(blocked), BLOCK, ALLOW)
                verdict = np.where(rule < len(rules), verdicts[rule], own)
                yield pa.record_batch([*[c.slice(a, b - a) for c in batch.columns[:3]], names.take(pa.array(rule)),
                                       pa.array(verdict, pa.string()), listed.take(pa.array(glob))],
                                      names=["page_id", "host", "path", "rule", "verdict", "glob"])

    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.select(F.col(identifier).alias("page_id"),
                         F.translate(F.regexp_extract(address, parts, 1), capitals, capitals.lower()).alias("host"),
                         F.regexp_extract(address, parts, 2).alias("path"))
    whole = split.withColumn("address", F.concat(F.lit("."), "host", "path"))
    kind = split.schema["page_id"].dataType.simpleString()
    return whole.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string, glob string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the addresses of all ``pages``."""
    return judged(storage.read(spark, folder, "pages"))
