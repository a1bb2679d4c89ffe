"""Stretches of a text that repeat the same words over and over, with their exact ends.

A run is a stretch of words with period ``q``: words ``q`` apart are the same,
and no neighbour continues it. Runs are read off a suffix automaton while words
are appended to it. Its suffix links form a tree, where the path from a prefix
to the root holds all ends of that prefix. Every node remembers where its words
ended last. Nodes on a path that ended at the same place form a segment, and a
segment is one splay tree, so that an appended word recolours its whole path in
few steps (the access operation of link-cut trees). Each segment it meets tells
that as many words as the segment is long ended ``d`` words earlier too. If
these are at least ``d`` words, they are a square, and together with all words
that agree before them they make up the run with period ``d`` so far.

Most texts hardly repeat themselves. So the automaton only reads stretches in
which every three words have been there before in the text, at a distance that
a run of the wanted length allows. Every such run lies in one of them whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import Words, mix, offsets_of, slices, text_of

# A run has at least this many words, and at least so many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_GRAM = 3


class LastEnds:
    """The suffix-link tree with the last end of every node's words; node 1 is the root, 0 stands for none."""

    def __init__(self):
        self.shallow, self.deep, self.up, self.last = [0, 0], [0, 0], [0, 0], [-1, -1]

    def add(self) -> None:
        for column in (self.shallow, self.deep, self.up):
            column.append(0)
        self.last.append(-1)

    def _rotate(self, x: int) -> None:
        shallow, deep, up = self.shallow, self.deep, self.up
        p = up[x]
        above = up[p]
        if shallow[p] == x:
            child = shallow[p] = deep[x]
            deep[x] = p
        else:
            child = deep[p] = shallow[x]
            shallow[x] = p
        if child:
            up[child] = p
        if above and shallow[above] == p:
            shallow[above] = x
        elif above and deep[above] == p:
            deep[above] = x
        else:
            # The top of a segment's tree knows the segment's end.
            self.last[x] = self.last[p]
        up[p], up[x] = x, above

    def _raise(self, x: int) -> None:
        """Make a node the top of its segment's tree."""
        shallow, deep, up = self.shallow, self.deep, self.up
        while (p := up[x]) and (shallow[p] == x or deep[p] == x):
            g = up[p]
            if g and (shallow[g] == p or deep[g] == p):
                self._rotate(p if (shallow[g] == p) == (shallow[p] == x) else x)
            self._rotate(x)

    def insert_above(self, node: int, new: int) -> None:
        """Put a new node between a node and its parent; it ended where the node did."""
        self._raise(node)
        before = self.shallow[node]
        self.shallow[new], self.up[new], self.shallow[node] = before, node, new
        if before:
            self.up[before] = new

    def access(self, leaf: int, parent: int, end: int) -> Iterator[tuple[int, int]]:
        """Colour the path from a new leaf to the root; yields each old segment's deepest node on it and its last end."""
        self.up[leaf] = parent
        below, x = leaf, parent
        while x:
            self._raise(x)
            last, cut = self.last[x], self.deep[x]
            yield x, last
            if cut:
                self.last[cut] = last
            self.deep[x] = below
            below, x = x, self.up[x]
        self.last[below] = end


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by start and period."""
    following, link, length = [{}, {}], [0, 0], [0, 0]
    ends = LastEnds()
    found, state = {}, 1
    for at, word in enumerate(words):
        new = len(link)
        following.append({})
        link.append(1)
        length.append(length[state] + 1)
        ends.add()
        while state and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state:
            target = following[state][word]
            if length[target] > length[state] + 1:
                copy = len(link)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                ends.add()
                ends.insert_above(target, copy)
                while state and following[state].get(word) == target:
                    following[state][word] = copy
                    state = link[state]
                link[target] = target = copy
            link[new] = target
        for node, last in ends.access(new, link[new], at):
            period, same = at - last, length[node]
            if same >= (LEAST_PERIODS - 1) * period and same + period >= LEAST_WORDS:
                # Later words that go on with the run replace its end.
                found[at + 1 - same - period, period] = same + period
        state = new
    return sorted((start, size, period) for (start, period), size in found.items())


def likely_stretches(words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first word and end of stretches that hold all runs; each run lies in one of them whole."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    count = max(len(words) - _GRAM + 1, 0)
    grams = mix(text[:count].astype(np.uint64))
    for k in range(_GRAM):
        grams = mix(grams + words[k:k + count].astype(np.uint64))
    inside = text[:count] == text[len(words) - count:]
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    distance = np.zeros(count + 1, np.int64)
    distance[order[again + 1]] = order[again + 1] - order[again]
    distance[:count][~inside] = 0
    edges = np.flatnonzero(np.diff(distance > 0, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return
    # A run of r periods q fills r q - q - 2 places here, each at most q after its like.
    most = (stops - starts + _GRAM - 1) // (LEAST_PERIODS - 1)
    least = np.minimum.reduceat(np.where(distance > 0, distance, len(words)), starts)
    for k in np.flatnonzero(least <= most).tolist():
        row = int(text[starts[k]])
        yield row, max(int(offsets[row]), int(starts[k] - most[k])), int(stops[k]) + _GRAM - 1


def _joined(stretches: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Stretches that overlap become one."""
    current = None
    for row, start, stop in sorted(stretches):
        if current and current[0] == row and start < current[2]:
            current = row, current[1], max(stop, current[2])
        else:
            if current:
                yield current
            current = row, start, stop
    if current:
        yield current


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(text_of(batch), lower=False)
        runs, counts = [], np.zeros(batch.num_rows, np.int64)
        dropped = np.zeros(len(words.at) + 1, np.int64)
        for row, start, stop in _joined(list(likely_stretches(words.at, words.offsets))):
            for first, length, period in runs_of(words.at[start:stop].tolist()):
                runs.append((first + start - words.offsets[row], length, period))
                counts[row] += 1
                dropped[start + first + period] += 1
                dropped[start + first + length] -= 1
        kept = np.cumsum(dropped[:-1]) == 0
        texts = pa.ListArray.from_arrays(pa.array(offsets_of(kept)[words.offsets].astype(np.int32)), words.distinct.take(pa.array(words.at[kept])))
        columns = np.array(runs, np.int64).reshape(-1, 3).T
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets_of(counts).astype(np.int32)), spans),
            pc.binary_join(texts, " ")], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, runs, collapsed`` per row of documents.

    ``runs`` lists start (in words from 0), length and period, by start and
    period. ``collapsed`` is the text without the words that a run repeats: of
    each run the first period stays. Words are runs without ASCII white space,
    joined by one space there. Null and empty texts have no runs and an empty
    text. Other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(_with_runs, RUNS)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    smallest period.
    """
    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    found = periodic_runs(docs)
    kind = "struct<start:bigint,length:bigint,period:bigint>"
    found = found.withColumn("best", F.aggregate("runs", F.lit(None).cast(kind), better))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
