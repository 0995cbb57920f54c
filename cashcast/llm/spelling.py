"""Spelling variants in a corpus's vocabulary, by composing finite-state machines.

The words of a group form a minimised acyclic acceptor. Composed with a transducer that makes exactly one edit and
with an acceptor again, it accepts the pairs of words that differ by one inserted, deleted or replaced
letter; these are enumerated level by level, each pair on one path.

Two words one edit apart agree in their first letters or in their last ones. So words are grouped twice, by the state
that their first letters lead to and, read backward, by the one that their last letters lead to, and pairs are
enumerated per group. Groups with very many words are cut into blocks, and each two blocks' acceptors are composed in a cell of their own.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.groups import bucket_cells, group_starts, whole_groups
from cashcast.storage import cut_lineage

#: Letters that words are made of.
WORD = "([A-Za-zÀ-ÿ]+)"

#: Words of one acceptor, about.
WORDS_PER_ACCEPTOR = 1 << 15

CELL = ["bucket", "cell_low", "cell_high"]


class Acceptor:
    """The minimised acyclic acceptor of sorted, distinct words, as arrays of states and of edges.

    Edges are sorted by state and letter. ``skipped`` counts the words that come before those
    behind an edge, so the sum along a path is the number of its word.
    """

    def __init__(self, words: list[str]):
        known: dict[tuple, int] = {}
        path: list[tuple[list, list, list]] = [([], [], [])]  # of the last word's states: final, letters, targets

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                final, letters, targets = path.pop()
                state = (bool(final), tuple(letters), tuple(targets))
                path[-1][2].append(known.setdefault(state, len(known)))

        last = ""
        for word in words:
            shared = len(commonprefix((last, word)))
            settle(shared)
            for letter in word[shared:]:
                path[-1][1].append(letter)
                path.append(([], [], []))
            path[-1][0].append(True)
            last = word
        settle(0)
        final, letters, targets = path[0]
        self.root = known.setdefault((bool(final), tuple(letters), tuple(targets)), len(known))
        self.final = np.array([final for final, _, _ in known])
        below, shortest, longest, skipped = [], [], [], []
        for final, _, targets in known:
            words_here = int(final)
            for target in targets:
                skipped.append(words_here)
                words_here += below[target]
            below.append(words_here)
            shortest.append(0 if final or not targets else 1 + min(shortest[t] for t in targets))
            longest.append(1 + max((longest[t] for t in targets), default=-1))
        self.shortest, self.longest = np.array(shortest), np.array(longest)
        self.skipped = np.array(skipped, dtype=np.int64)
        self.letter = np.array([ord(c) for _, letters, _ in known for c in letters], dtype=np.int64)
        self.target = np.array([t for _, _, targets in known for t in targets], dtype=np.int64)
        self.degree = np.array([len(targets) for _, _, targets in known])
        self.first = np.cumsum(self.degree) - self.degree
        self._key = np.repeat(np.arange(len(known)), self.degree) << 21 | self.letter

    def edges(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All edges of the given states: for each, the place of its state and the edge."""
        degree = self.degree[states]
        place = np.repeat(np.arange(len(states)), degree)
        return place, np.arange(len(place)) - np.repeat(np.cumsum(degree) - degree, degree) + np.repeat(self.first[states], degree)

    def edge_with(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The edge of each state with the letter beside it, or -1."""
        if not len(self._key):
            return np.full(len(states), -1)
        wanted = states << 21 | letters
        at = np.minimum(np.searchsorted(self._key, wanted), len(self._key) - 1)
        return np.where(self._key[at] == wanted, at, -1)


def one_edit_pairs(left: Acceptor, right: Acceptor, fixed: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words (of ``left``, of ``right``) that are one edit apart and agree in the first ``fixed`` letters.

    A composed state is a row of four columns: both acceptors' states and the numbers of both words so far. The
    edit is made where the words first differ: a letter that one word has
    more must not be the next letter of the other, so each pair has one path.
    """

    def along(at: np.ndarray, barred: np.ndarray | None = None) -> np.ndarray:
        """Move on by equal letters."""
        place, edge = left.edges(at[:, 0])
        other = right.edge_with(at[place, 1], left.letter[edge])
        open_ = other >= 0
        if barred is not None:
            open_ &= left.letter[edge] != barred[place]
        return both(at[place[open_]], edge[open_], other[open_])

    def both(at: np.ndarray, edge: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.stack([left.target[edge], right.target[other], at[:, 2] + left.skipped[edge], at[:, 3] + right.skipped[other]], axis=1)

    def alive(at: np.ndarray) -> np.ndarray:
        """Whether the words can end together."""
        return (left.shortest[at[:, 0]] <= right.longest[at[:, 1]]) & (right.shortest[at[:, 1]] <= left.longest[at[:, 0]])

    found = [np.empty((0, 2), dtype=np.int64)]
    same = np.array([[left.root, right.root, 0, 0]])
    edited, barred, depth = np.empty((0, 4), dtype=np.int64), np.empty(0, dtype=np.int64), 0
    while len(same) or len(edited):
        found.append(edited[left.final[edited[:, 0]] & right.final[edited[:, 1]], 2:])
        edited = [along(edited, barred)]
        barred = [np.zeros(len(edited[0]), dtype=np.int64)]
        if depth >= fixed:
            place, edge = left.edges(same[:, 0])
            dropped = same[place]
            dropped[:, 0], dropped[:, 2] = left.target[edge], dropped[:, 2] + left.skipped[edge]
            again, other = right.edges(same[place, 1])
            replaced = left.letter[edge[again]] != right.letter[other]
            changed = both(same[place[again[replaced]]], edge[again[replaced]], other[replaced])
            place, other = right.edges(same[:, 1])
            added = same[place]
            added[:, 1], added[:, 3] = right.target[other], added[:, 3] + right.skipped[other]
            for part, letters in ((dropped, left.letter[edge]), (added, right.letter[other]), (changed, np.zeros(len(changed), dtype=np.int64))):
                kept = alive(part)
                edited.append(part[kept])
                barred.append(letters[kept])
            # A letter dropped or added doesn't move the other word, so these may end at once: accept them at the next level's start.
        edited, barred = np.concatenate(edited), np.concatenate(barred)
        same, depth = along(same), depth + 1
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1]


def vocabulary(docs: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """(word, n) for all words of ``shortest`` letters or more that occur ``fewest`` times or more; A-Z count as a-z."""
    upper = "".join(map(chr, range(65, 91)))
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(1))).alias("run")).filter(F.char_length("run") >= shortest)
    # Counted as written first, so that only distinct runs are lower-cased.
    counts = runs.groupBy("run").agg(F.count("*").alias("n"))
    return counts.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= fewest)


def near_words(words: DataFrame, fixed: int, block: int) -> DataFrame:
    """(word, n_near, near_n, near) for words with any other one edit away: their number, and the most frequent of them.

    Every word has 2 * fixed letters or more. Of equally frequent words the first in code-point order is named.
    """
    members = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    members = members.withColumn("read", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
    members = members.withColumn("bucket", F.concat(F.when(F.col("backward"), "<").otherwise(">"), F.substring("read", 1, fixed)))

    def composed(batches):
        for table in whole_groups(batches, CELL, block):
            starts = group_starts(table, CELL)
            cell = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
            # The cell's number is the first letter, so one acceptor serves all cells and each has a state of its own to start from.
            paths = [chr(c) + word for c, word in zip(cell, table.column("read").to_pylist())]
            order = np.array(sorted(range(len(paths)), key=paths.__getitem__))
            low, high, own = (table.column(name).to_numpy()[order] for name in ("cell_low", "cell_high", "block"))
            sides = [order[own == low], order[own == high]]
            left = Acceptor([paths[i] for i in sides[0]])
            right = left if (low == high).all() else Acceptor([paths[i] for i in sides[1]])
            a, b = one_edit_pairs(left, right, 1 + fixed)
            a, b = sides[0][a], sides[1][b]
            across = (table.column("cell_low").to_numpy() != table.column("cell_high").to_numpy())[a]
            a, b = np.append(a, b[across]), np.append(b, a[across])
            words = table.column("word").to_pylist()
            heads = np.array([word[:fixed] for word in words])
            # Pairs that agree at both ends were found by their first letters.
            once = ~table.column("backward").to_numpy()[a] | (heads[a] != heads[b])
            a, b = a[once], b[once]
            n = table.column("n").to_pylist()
            by_rank = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
            rank = np.empty(len(words), dtype=np.int64)
            rank[by_rank] = np.arange(len(words))
            best = np.full(len(words), len(words))
            np.minimum.at(best, a, rank[b])
            near = np.bincount(a, minlength=len(words))
            at = np.flatnonzero(near)
            first = pa.array(by_rank[best[at]])
            columns = [table.column("word").take(pa.array(at)), pa.array(near[at]), table.column("n").take(first), table.column("word").take(first)]
            yield from pa.table(columns, ["word", "n_near", "near_n", "near"]).to_batches()

    met = bucket_cells(members, "bucket", "word", block).mapInArrow(composed, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the word that following forms ends at. Each pass doubles the steps taken."""
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = cut_lineage(steps, "last-forms")
        roots, moved = steps.drop("moved"), not steps.filter("moved").isEmpty()
    return roots


def spelling_variants(
    docs: DataFrame, shortest: int = 6, fewest: int = 5, ratio: int = 5, words_per_acceptor: int = WORDS_PER_ACCEPTOR
) -> DataFrame:
    """Every word of the texts with the far more frequent word that it is probably a misspelling of.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z counted as a-z, with ``shortest`` letters or
    more and ``fewest`` occurrences or more in all rows together; repeated rows count as often as they occur. Two
    words are near if one edit apart. Returns word, form, root, n, n_near and form_n: ``form`` is the most frequent near word (ties:
    the first in code-point order) if it occurs at least ``ratio`` times as often as the word, else null; ``root`` is
    where following forms ends, the word itself without one. Null and empty texts have no words, words may be of any
    length, columns other than ``text`` are ignored, and an empty table gives an empty result. ``ratio`` must be over 1.
    """
    words = cut_lineage(vocabulary(docs, shortest, fewest), "vocabulary")
    near = near_words(words, shortest // 2, words_per_acceptor)
    much = F.col("near_n") >= ratio * F.col("n")
    named = words.join(near, "word", "left").select(
        "word", F.when(much, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, F.col("near_n")).alias("form_n")
    )
    named = cut_lineage(named, "word-forms")
    roots = last_forms(named.filter("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
