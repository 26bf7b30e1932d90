"""Document fingerprints of closed syncmers, by Spark functions alone.

A run of ``k`` words is a closed syncmer if the word with the smallest hash in it is its first or last.
Whether it is depends on these words only, so that two texts choose the same anchors wherever they agree.
Where a text has no spaces between its words, runs of characters stand in for them.
The fingerprint keeps an eighth of the anchors, those with the smallest hashes, and where they stand. It grows
with the text, so that a short text is also found inside a long one; of short texts it keeps more. Two
fingerprints are compared by the anchors that they share in the same order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in an anchor.
K = 3
#: Characters of the longest word. What is longer, such as a Chinese or Thai sentence, is read by characters.
WORD_CHARS = 20
#: Characters that stand in for a word there.
RUN_CHARS = 3
#: One of so many anchors is in a fingerprint, as 16 hexadecimal digits,
SPARSE = 8
#: but so many at least, if the text has them.
SKETCH = 64
#: Bits of a sketched anchor that hold its position; those of its hash stand above.
PLACE = 30


def words_of(text: Column) -> Column:
    """The words of a text, parted by any white space. One of more than ``WORD_CHARS`` characters gives way to
    the overlapping runs of ``RUN_CHARS`` characters in it, so that an edit changes only those around it."""

    def runs(word: Column) -> Column:
        def cut(characters: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(characters) - (RUN_CHARS - 1))
            return F.transform(starts, lambda i: F.array_join(F.slice(characters, i, RUN_CHARS), ""))

        return F.when(F.char_length(word) > WORD_CHARS, _let(F.split(word, ""), cut)).otherwise(F.array(word))

    def read(words: Column) -> Column:
        long = F.exists(words, lambda w: F.char_length(w) > WORD_CHARS)
        return F.when(long, F.flatten(F.transform(words, runs))).otherwise(words)

    return _let(F.split(text, r"[\s\x{85}\p{Z}]+"), read)


def anchors(text: Column, k: int = K) -> Column:
    """The closed syncmers of a text in their order: an array of ``position, hash``, counted in words.

    A text without any, such as one of fewer than ``k`` words or an empty or null one, is one anchor."""
    words = F.transform(words_of(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))

    def choose(hashes: Column) -> Column:
        def at(i: Column) -> Column:
            run = F.slice(hashes, i + 1, k)
            least = F.array_min(run)
            edge = (F.get(run, F.lit(0)) == least) | (F.get(run, F.lit(k - 1)) == least)
            return F.when(edge, F.struct(i.alias("position"), F.xxhash64(run).alias("hash")))

        runs = F.filter(F.transform(F.sequence(F.lit(0), F.size(hashes) - k), at), lambda a: a.isNotNull())
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(hashes).alias("hash")))
        chosen = _let(runs, lambda found: F.when(F.size(found) > 0, found).otherwise(whole))
        return F.when(F.size(hashes) < k, whole).otherwise(chosen)

    return _let(words, choose)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE)


def sketch(text: Column, k: int = K) -> Column:
    """The anchors of a text with the smallest 32-bit hashes, sorted by them: each hash once, with the first
    position it has."""

    def pack(a: Column) -> Column:
        return F.shiftleft(a["hash"].bitwiseAND(0xFFFFFFFF), PLACE) + a["position"]

    def first(every: Column) -> Column:
        return F.filter(every, lambda a, i: (i == 0) | (_hash(a) != _hash(F.get(every, i - 1))))

    every = _let(F.sort_array(F.transform(anchors(text, k), pack)), first)
    return F.filter(every, lambda a, i: (i < SKETCH) | (_hash(a) < (1 << 32) // SPARSE))


def fingerprint(sketched: Column) -> Column:
    """A sketch as text."""
    return F.lower(F.array_join(F.transform(sketched, lambda a: F.lpad(F.hex(a), 16, "0")), ""))


def _compare(a: Column, b: Column, share) -> Column:
    """``share(common, size of a, size of b)``, counted among the hashes up to which both sketches are whole.
    A common anchor counts if it follows the one before it in both texts."""

    def whole(of: Column) -> Column:
        last = F.greatest(_hash(F.element_at(of, -1)), F.lit((1 << 32) // SPARSE - 1))
        return F.when(F.size(of) < SKETCH, F.lit(1 << 32)).otherwise(last)

    def matched(both: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            y = F.get(both, i + 1)
            place, other = (F.shiftright(v, 1).bitwiseAND((1 << PLACE) - 1) for v in (x, y))
            ordered = F.when(x.bitwiseAND(1) == 0, F.shiftleft(place, PLACE) + other).otherwise(F.shiftleft(other, PLACE) + place)
            return F.when(F.shiftright(x, PLACE + 1) == F.shiftright(y, PLACE + 1), ordered)

        return F.sort_array(F.filter(F.transform(both, pair), lambda p: p.isNotNull()))

    def in_order(pairs: Column) -> Column:
        def place(p: Column) -> Column:
            return p.bitwiseAND((1 << PLACE) - 1)

        return F.size(F.filter(pairs, lambda p, i: (i == 0) | (place(p) > place(F.get(pairs, i - 1)))))

    def count(limit: Column) -> Column:
        def below(of: Column, side: int) -> Column:
            return F.transform(F.filter(of, lambda x: _hash(x) <= limit), lambda x: F.shiftleft(x, 1) + side)

        def compared(sides: Column) -> Column:
            x, y = sides["x"], sides["y"]
            common = _let(_let(F.sort_array(F.concat(x, y)), matched), in_order)
            return share(common, F.size(x), F.size(y))

        return _let(F.struct(below(a, 0).alias("x"), below(b, 1).alias("y")), compared)

    return _let(F.least(whole(a), whole(b)), count)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of anchors that two sketched texts have in common and in order, from 0 to 1."""
    return _compare(a, b, lambda common, x, y: F.coalesce(F.try_divide(2.0 * common, x + y), F.lit(0.0)))


def contained(a: Column, b: Column) -> Column:
    """The estimated share of the anchors of ``a`` that ``b`` has too, in order, however long ``b`` is."""
    return _compare(a, b, lambda common, x, y: F.coalesce(F.try_divide(1.0 * common, x), F.lit(0.0)))


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """``docs`` with the sketch of the column ``text`` in a new column ``name``. Equal texts have equal
    sketches. A column called ``name`` is replaced; all rows and other columns stay."""
    return docs.withColumn(name, sketch(F.col(text)))
