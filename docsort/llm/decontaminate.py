"""Benchmark decontamination with canonical templates.

Numbers, the units after them and names become typed placeholders, so a question asked again with other values
has the same template. Template windows of documents and benchmark items meet in a hash join, and the values behind
the placeholders must then be the item's own or correspond one to one along the match. Items too short or too plain for that are looked up word by word. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from docsort.llm.frames import let
from docsort.operators.ranking import bounded_broadcast
from docsort.session import checkpoint_root

WINDOW = 8
#: A window with fewer plain words says too little about where it comes from.
LEAST_PLAIN = 4
#: Thirteen words in a row, or the whole item if it is shorter.
LEAST_WINDOWS = 6
#: In scripts without spaces each character is a word; 26 in a row say about as much as thirteen words.
LEAST_CHARACTER_WINDOWS = 19
BROADCAST_ROWS = 200_000

NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
SPACE = r"[ \t-\r]+"
#: Thai to Burmese, Khmer, kana and Han; the outer range settles most characters at once.
_UNSPACED = (
    r"[\x{e00}-\x{3ffff}&&[\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}"
    r"\x{3400}-\x{4dbf}\x{4e00}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}]]"
)
#: Punctuation that belongs to the sentence; signs such as minus and percent belong to the value.
_MARK = r"[\p{P}&&[^-*/%#&@\\]]"
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers g kg mg "
    "lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml liter liters litre litres gallon "
    "gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degrees mph kph hz khz mhz w kw v"
)


def _spaced(text: Column) -> Column:
    """The text with blanks around each character of scripts that do not separate words."""
    return F.regexp_replace(text, rf"({_UNSPACED}\p{{M}}*)", " $1 ")


def _marked(text: Column) -> Column:
    """The text with placeholders; white space stays as it is, so words keep their places."""
    text = F.regexp_replace(text, r"\p{N}+(?:[.,:/]\p{N}+)*", NUMBER)
    text = F.regexp_replace(text, rf"(?<={NUMBER} ?)(?i:{'|'.join(UNITS.split())})(?!\p{{L}})", UNIT)
    return F.regexp_replace(text, r"(?<=[\p{Ll},;:] )\p{Lu}\p{Ll}+", NAME)


def _plain(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, rf"[^\p{{L}}\p{{M}}{NUMBER}-{NAME} \t-\r]+", ""))


def _trimmed(text: Column) -> Column:
    """Lower-cased words without the punctuation around them."""
    return F.lower(F.regexp_replace(text, rf"(?<![^ \t-\r]){_MARK}+|(?<!{_MARK}){_MARK}++(?![^ \t-\r])", ""))


def _window_hashes(words: Column) -> Column:
    """A hash for each window of eight words, from pairs, pairs of pairs and pairs of those."""

    def paired(hashes: Column, step: int) -> Column:
        # what a lambda is given is computed once, however often its body uses it
        rest = F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1)))
        both = F.zip_with(hashes, rest, lambda a, b: F.xxhash64(a, b))
        return both if 2 * step == WINDOW else let(both, lambda hashes: paired(hashes, 2 * step))

    return let(words, lambda words: F.slice(paired(words, 1), 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))))


def _text_key(text: str) -> list[Column]:
    return [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2")]


def _windows(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """A row for each window: its place, template words and the value behind each of them."""
    whole = _spaced(F.coalesce(F.col(text), F.lit("")))
    pairs = F.filter(
        F.zip_with(
            F.split(_marked(whole), SPACE),
            F.split(whole, SPACE),
            lambda marked, word: F.struct(_plain(marked).alias("word"), _trimmed(word).alias("value")),
        ),
        lambda pair: pair["word"] != "",
    )
    # windows are cut before they become rows, else every row would carry the whole text
    cut = let(
        pairs,
        lambda pairs: F.when(
            F.size(pairs) >= WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size(pairs) - WINDOW + 1),
                lambda place: F.struct(place.alias("place"), F.slice(pairs, place, WINDOW).alias("pairs")),
            ),
        ),
    )
    # a plain explode would first filter by the size of its array, and so compute it twice
    placed = rows.select(*keys, F.explode_outer(cut).alias("window")).where("window IS NOT NULL")
    words, values = F.col("window.pairs.word").alias("words"), F.col("window.pairs.value").alias("values")
    return placed.select(*keys, F.col("window.place").alias("place"), words, values)


def _is_slot(word: Column) -> Column:
    return word.rlike(f"[{NUMBER}-{NAME}]")


def _item_windows(items: DataFrame) -> DataFrame:
    """The windows of items ``item_id, t`` with enough plain words, as ``item_id, item_place, item_values, words``.

    A first word is also read as it would be within a sentence and after a number, where it can be a name or a unit.
    """
    before = F.explode(F.array(F.lit(""), F.lit("a "), F.lit("1 "))).alias("before")
    read = items.select("item_id", before, F.regexp_replace("t", rf"^{SPACE}", "").alias("t"))
    read = _windows(read.select("item_id", "before", F.concat("before", "t").alias("t")), ["item_id", "before"], "t")
    read = read.where("before = '' OR place = 2").withColumn("place", F.when(F.col("before") == "", F.col("place")).otherwise(1))
    n_plain = F.size(F.filter("words", lambda word: ~_is_slot(word)))
    read = read.groupBy("item_id", F.col("place").alias("item_place"), F.col("values").alias("item_values")).agg(
        F.max(n_plain).alias("n_plain"), F.collect_set("words").alias("readings")
    )
    return read.where(F.col("n_plain") >= LEAST_PLAIN).select("item_id", "item_place", "item_values", F.explode("readings").alias("words"))


def _find_whole(documents: DataFrame, items: DataFrame, text: str) -> DataFrame | None:
    """``key1, key2, item_id`` of each text that holds all words of an item in a row, or nothing if no item has words."""

    def exact(text: str) -> Column:
        return F.filter(F.split(_trimmed(_spaced(F.col(text))), SPACE), lambda word: word != "")

    def phrase(words: Column | str) -> Column:
        return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    # the first words of an item find the texts, in which all its words are then sought
    items = items.select("item_id", exact("t").alias("words")).where(F.size("words") > 0)
    items = items.select("item_id", phrase("words").alias("phrase"), F.slice("words", 1, WINDOW).alias("start"))
    items = items.select("item_id", "phrase", F.size("start").alias("n"), F.xxhash64(F.size("start"), "start").alias("h")).checkpoint()
    lengths = sorted(row.n for row in items.select("n").distinct().collect())
    if not lengths:
        return None

    def hashes(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)))
        each = F.transform(places, lambda at: F.array(*[F.xxhash64(F.lit(n), F.slice(words, at, n)) for n in lengths]))
        return F.array_distinct(F.flatten(each))

    rows = documents.where(F.col(text).isNotNull())
    starts = rows.select(*_text_key(text), F.explode_outer(let(exact(text), hashes)).alias("h"))
    found = starts.join(bounded_broadcast(items, BROADCAST_ROWS), "h").select("key1", "key2", "item_id", "phrase").distinct().checkpoint()
    keys = bounded_broadcast(found.select("key1", "key2").distinct(), BROADCAST_ROWS)
    suspects = rows.select(*_text_key(text), F.col(text).alias("t")).join(keys, ["key1", "key2"], "left_semi")
    suspects = suspects.dropDuplicates(["key1", "key2"]).select("key1", "key2", phrase(exact("t")).alias("t"))
    return suspects.join(found, ["key1", "key2"]).where(F.contains("t", "phrase")).select("key1", "key2", "item_id").distinct()


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Returns ``key1, key2, item_id, n_windows`` for each distinct text that holds an item or a variant of it.

    ``key1, key2`` are hashes of the text, as ``text_keys`` gives them for rows. An item counts as leaked if six windows
    (thirteen words in a row), or all windows of a shorter item, match at one alignment. Windows with the item's own values
    always count, those with other values only if all values of the alignment correspond one to one. Items without a window of enough plain words, such as those under eight words, leak where all their words stand in a row,
    and have one window. Null texts and items without words match nothing. Items with equal ids count as one.
    """
    checkpoint_root(documents.sparkSession)
    benchmark = benchmark.select(F.col(item).alias("item_id"), F.col(item_text).alias("t"))
    items = _item_windows(benchmark).checkpoint()
    characters = F.size(F.filter("words", lambda word: word.rlike(f"^{_UNSPACED}")))
    least = F.when(F.avg(characters) > WINDOW / 2, LEAST_CHARACTER_WINDOWS).otherwise(LEAST_WINDOWS)
    needed = items.groupBy("item_id").agg(F.least(F.countDistinct("item_place"), least).alias("needed"))
    whole = _find_whole(documents, benchmark.join(items.select("item_id").distinct(), "item_id", "left_anti"), text)

    words = F.filter(F.split(_plain(_marked(_spaced(F.col(text)))), SPACE), lambda word: word != "")
    hashes = documents.select(*_text_key(text), words.alias("words")).select("key1", "key2", _window_hashes(F.col("words")).alias("h"))
    wanted = items.select(F.col("words")).distinct().select(_window_hashes(F.col("words"))[0].alias("h")).distinct()
    found = hashes.select("key1", "key2", F.explode_outer("h").alias("h")).join(
        bounded_broadcast(wanted, BROADCAST_ROWS), "h", "left_semi"
    )
    found = found.select("key1", "key2").distinct().checkpoint()

    suspects = documents.select(*_text_key(text), F.col(text).alias("t")).join(
        bounded_broadcast(found, BROADCAST_ROWS), ["key1", "key2"], "left_semi"
    )
    matches = _windows(suspects, ["key1", "key2"], "t").join(items, "words")
    slots = F.filter(
        F.zip_with(
            "words",
            F.arrays_zip("item_values", "values"),
            lambda word, pair: F.when(_is_slot(word), pair),
        ),
        lambda pair: pair.isNotNull(),
    )
    matches = matches.select("key1", "key2", "item_id", "item_place", (F.col("place") - F.col("item_place")).alias("shift"), slots.alias("slots"))
    verbatim = F.forall("slots", lambda pair: pair["item_values"] == pair["values"])
    aligned = matches.groupBy("key1", "key2", "item_id", "shift").agg(
        F.size(F.collect_set("item_place")).alias("n_all"),
        F.size(F.collect_set(F.when(verbatim, F.col("item_place")))).alias("n_verbatim"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )
    one_to_one = (F.size(F.array_distinct("slots.item_values")) == F.size("slots")) & (
        F.size(F.array_distinct("slots.values")) == F.size("slots")
    )
    counted = aligned.withColumn("n_windows", F.when(one_to_one, F.col("n_all")).otherwise(F.col("n_verbatim")).cast("long"))
    leaked = counted.join(needed, "item_id").where("n_windows >= needed")
    leaked = leaked.groupBy("key1", "key2", "item_id").agg(F.max("n_windows").alias("n_windows"))
    return leaked if whole is None else leaked.union(whole.withColumn("n_windows", F.lit(1).cast("long")))


def leaks_by_document(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns a row ``key, item_id, n_windows`` for each document and each benchmark item that it leaks."""
    leaks = find_leaks(documents, benchmark, text).checkpoint()
    keyed = documents.select(F.col(key), *_text_key(text))
    return keyed.join(bounded_broadcast(leaks, BROADCAST_ROWS), ["key1", "key2"]).select(key, "item_id", "n_windows")


def drop_leaking(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    leaking = find_leaks(documents, benchmark, text).select("key1", "key2").distinct().checkpoint()
    leaking = bounded_broadcast(leaking.withColumnsRenamed({"key1": "leak1", "key2": "leak2"}), BROADCAST_ROWS)
    one, two = _text_key(text)
    return documents.join(leaking, (one == F.col("leak1")) & (two == F.col("leak2")), "left_anti")
