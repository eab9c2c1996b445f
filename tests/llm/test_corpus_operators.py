"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from docsort.llm import byte_bpe, decontaminate, jobs, language_id, personal_data, quality_model, quality_rules, simhash
from docsort.llm import suffix_dedup, suffix_sort, url_filter, warc
from docsort.llm.char_tagger import CharTagger
from docsort.llm.suffix_sort import Scratch, sort_suffixes

ODD = [
    (1, "a b c a b c"), (2, ""), (3, None), (4, "a a a a"), (None, "no key"), (5, "x y z\n\nx y z\n \x0b\n"), (5, "x y z\n\nx y z\n \x0b\n"),
    (6, "word " * 3000), (7, "é" * 5000), (8, "日本語 café　\x85 don't 12²"),
]


def frame(spark, rows, extra=False):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({"key": F.lit(1), "fp": F.lit("x"), "spans": F.lit(2)}) if extra else docs


def key(row):
    return tuple((value is None, value if value is not None else 0) for value in row)


@pytest.mark.parametrize("short", [1, 1 << 20])
def test_suffixes_match_plain_sorting(monkeypatch, short):
    monkeypatch.setattr(suffix_sort, "SHORT", short)
    random = np.random.default_rng(0)
    for n in range(150):
        text = np.r_[np.tile(random.integers(1, 4, random.integers(1, 40)), 1 + n % 3), 0]
        with Scratch(1 << 30 if n % 2 else 4) as scratch:
            order, shared = sort_suffixes(text, scratch, 20)
        tails = [tuple(text[i:]) for i in range(len(text))]
        assert list(order) == sorted(range(len(text)), key=tails.__getitem__)
        pairs = zip(order[:-1], order[1:], strict=True)
        assert list(shared[1:]) == [min(20, len(os.path.commonprefix([tails[a], tails[b]]))) for a, b in pairs]


def test_repeats_match_brute_force(spark):
    random, length = np.random.default_rng(1), 20
    words = ["alpha", "beta", "gamma", "delta", "é", "x"]
    rows = ODD[:6] + [(20 + i, " ".join(random.choice(words, 30))) for i in range(40)]
    seen = Counter(b[i : i + length] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    want = []
    for doc, text in rows:
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            covered[i : i + length] |= seen[data[i : i + length]] > 1
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        want.append((doc, len(data), int(covered.sum()), int((np.diff(np.r_[0, covered]) == 1).sum()), sha256(kept).hexdigest()))
    got = suffix_dedup.remove_repeats(frame(spark, rows, extra=True), length=length).collect()
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_no_sort_holds_a_shard_above_the_bound(spark, monkeypatch):
    random, length, sizes = np.random.default_rng(2), 60, []
    filler = ["".join(random.choice(list("abcdefgh "), 70)) for _ in range(60)]
    phrases = [f"this phrase stands in every text, {i:06d}" for i in range(3000)]
    # the phrase with the least hash draws all strings around it into one shard
    phrase = min(phrases, key=lambda text: suffix_dedup._gram_hashes(np.frombuffer(text.encode(), np.uint8), 40)[0])
    rows = [(i, filler[i] + phrase + filler[-1 - i // 2]) for i in range(40)] + [(50, "x" * 90), (51, filler[3][5:] + phrase + "!")]
    seen = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    want = {}
    for doc, text in rows:
        covered = {j for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for j in range(i, i + length)}
        want[doc] = sha256("".join(c for j, c in enumerate(text) if j not in covered).encode()).hexdigest()
    sort = suffix_dedup._sort_shards

    def watched(stretched, length):
        sizes.extend(row[0] for row in stretched.groupBy("shard").agg(F.sum(F.octet_length("bytes"))).select("sum(octet_length(bytes))").collect())
        return sort(stretched, length)

    monkeypatch.setattr(suffix_dedup, "_sort_shards", watched)
    monkeypatch.setattr(suffix_dedup, "LARGE_BYTES", 500, raising=False)
    got = {row.doc_id: row.kept_sha256 for row in suffix_dedup.remove_repeats(frame(spark, rows), length=length).collect()}
    assert got == want and max(sizes) <= 500


def test_bpe_equals_the_tiktoken_library_and_decodes(spark):
    ranks = jobs.tokenizer_ranks()
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode(frame(spark, ODD, extra=True), ranks, decoded="decoded").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_fingerprint_groups_match_all_pairs(spark):
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()
    rows = ODD + [(100 + i, " ".join(base * 6 + [f"w{i % 9}"])) for i in range(30)]
    prints = {simhash.fingerprint(text, 3) for _, text in rows}
    want = {}
    for start in prints:
        group, todo = {start}, [start]
        while todo:
            one = todo.pop()
            new = {p for p in prints - group if (p ^ one).bit_count() <= 3}
            group |= new
            todo += new
        want[start] = min(doc for doc, text in rows if doc is not None and simhash.fingerprint(text, 3) in group) if any(
            doc is not None for doc, text in rows if simhash.fingerprint(text, 3) in group) else None
    got = simhash.near_duplicate_groups(frame(spark, rows), 3, 3).collect()
    assert len(got) == len(rows)
    assert all(row.component_id == want[row.fp % (1 << 64)] for row in got)
    kept = simhash.keep_representatives(frame(spark, rows, extra=True), 3, 3).collect()
    assert len(kept) == len({row.component_id for row in got})


def test_near_duplicates_meet_without_a_broadcast(spark, capsys):
    rows = frame(spark, [(i, f"some words that {i // 2} texts share") for i in range(20)])
    for found in (simhash.near_duplicate_groups(rows, 3, 3), simhash.keep_representatives(rows, 3, 3)):
        assert found.collect()
        found.explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_quality_ledger_matches_brute_force(spark):
    def measure(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        again = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    rows = quality_rules.ledger(frame(spark, ODD, extra=True))
    want = [(doc, *measure(text)) for doc, text in ODD]
    assert sorted((tuple(row)[:6] for row in rows.collect()), key=key) == sorted(want, key=key)
    failed = {row.rule: (row.n_failed, row.n_failed_alone) for row in quality_rules.ablations(rows, "base").collect()}
    assert failed["few_words"] == (9, 5)


def test_templates_catch_other_values_but_not_other_questions(spark):
    question = "Tom has 12 apples and he gives 5 of them to his friend Ann who lives 3 miles away from the old school"
    other = "So Kim has 40 apples and he gives 9 of them to his friend Bob who lives 7 km away from the old school"
    mixed = "So Kim has 12 apples and he gives 12 of them to his friend Bob who lives 7 km away from the old school"
    docs = frame(spark, [*ODD, (50, question), (51, other), (51, other), (52, mixed), (53, "Tom has 12 apples and he likes it")])
    bench = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    assert sorted(row.doc_id for row in decontaminate.leaks_by_document(docs, bench).collect()) == [50, 51, 51]
    assert decontaminate.drop_leaking(docs, bench).count() == len(ODD) + 2
    assert decontaminate.leaks_by_document(docs, bench.limit(0)).count() == 0


def test_verbatim_passages_leak_whatever_the_other_values_are(spark):
    start = "A farmer keeps 12 hens, and every morning she walks down to the barn to collect the eggs and sells them "
    item = start + "at the market, where another farmer with 12, or so the people say, brown hens has a stall of his own"
    docs = frame(spark, [(1, item.replace("with 12,", "with 13,")), (2, item.replace("12, or", "12 or")), (3, "No hens at all")])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(row.doc_id for row in decontaminate.leaks_by_document(docs, bench).collect()) == [1, 2]


def test_short_items_leak_in_the_middle_of_a_sentence(spark):
    item = "What is the boiling point of water at sea level?"
    texts = ["and then we asked the class " + item, "He said: " + item, "In lesson 7 " + item, item, "Then the boiling point of water at sea level"]
    bench = spark.createDataFrame([(1, item), (2, "Hours after they had left the old house")], "item_id long, text string")
    docs = frame(spark, list(enumerate([*texts, "It was 5 Hours after they had left the old house"])))
    found = decontaminate.leaks_by_document(docs, bench).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(0, 1), (1, 1), (2, 1), (3, 1), (5, 2)]


def test_items_without_a_usable_window_leak_as_a_whole(spark):
    chinese = "一个农夫养了十二只母鸡，每天早上她都走到谷仓去收集鸡蛋，然后在市场上把它们卖掉。"
    items = ["Name the largest planet.", "3 + 4 = ?", "1 2 3 5 8 13 21 34 55 89", chinese, "最高的山？", "?", None]
    texts = [
        "so, name the largest planet!", "we know 3 + 4 = 7", "Go on: 1 2 3 5 8 13 21 34 55 89, and so on", "他说：" + chinese[:30] + "完",
        "世界上最高的山在哪里", "name the largest planets; 3 - 4 = 7; 1 2 3 5 8 13 21 34 55 90; " + chinese[:15], None,
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.leaks_by_document(frame(spark, list(enumerate(texts))), bench).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(i, i) for i in range(5)]


def test_tagger_gradient_is_right():
    tagger, random = CharTagger.create(5, 3), np.random.default_rng(0)
    tagger.weights = {name: value.astype(float) for name, value in tagger.weights.items()}
    symbols, tags = random.integers(0, 98, (4, 6)), random.integers(0, 5, (4, 6))
    grads = tagger.gradients(symbols, tags)[1]
    for name, weights in tagger.weights.items():
        at = (symbols[0, 2], 1) if name.endswith("_in") else (0,) * weights.ndim
        weights[at] += 1e-3
        above = tagger.gradients(symbols, tags)[0]
        weights[at] -= 2e-3
        assert (above - tagger.gradients(symbols, tags)[0]) / 2e-3 == pytest.approx(grads[name][at], abs=1e-3)
        weights[at] += 1e-3


def test_base_spans_and_redaction():
    text = "x 300.1.1.1 y 4539 1488 0343 6467 z +1 (551) 555-0826"
    kinds = [(personal_data.KINDS[kind], text[a:b]) for a, kind, b in personal_data.base_spans(text)]
    assert kinds == [("card", "4539 1488 0343 6467"), ("phone", "+1 (551) 555-0826")]
    assert personal_data.redact("call 1 551 555 0826 now", [(5, 3, 19)]) == "call [phone] now"


def test_tagger_finds_phone_numbers_in_looser_writing(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where(F.col("text").rlike("[0-9@]"))
    tagger = personal_data.learn(docs.where(~jobs.held_out()))
    texts = [row.text for row in docs.where(jobs.held_out()).select("text").distinct().collect()]
    for loosen in (lambda v: v[1:], lambda v: re.sub(r"[^0-9]+", " ", v[1:]), lambda v: re.sub(r"[^0-9]+", ".", v[1:])):
        found = total = 0
        for text in texts:
            for start, end in [(a, b) for a, kind, b in personal_data.base_spans(text) if kind == 3]:
                phone = loosen(text[start:end])
                changed = text[:start] + phone + text[end:]
                added = personal_data.added_spans([changed], [personal_data.base_spans(changed)], tagger)[0]
                found += any(a <= start + 3 and b == start + len(phone) for a, _, b in added)
                total += 1
        assert found > 0.8 * total > 10
    rows = {row.doc_id: row for row in personal_data.find_spans(frame(spark, [*ODD[:4], (60, "+1 (551) 555-0826")]), tagger).collect()}
    assert rows[60].spans == rows[60].base and len(rows[60].base) == 1 and not rows[2].spans and not rows[3].spans


def test_url_rules_and_segmentation(spark):
    urls = ["http://A.Example.com/en/1?x", "http://www.example.com/en/2", "ftp://b.net/es/", "http://cheapbets.org/a", None, "no scheme", "http://example.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages, jobs.URL_RULES, {"cheap": 9, "bets": 9, "he": 2}).collect()}
    assert [got[i].rule for i in range(7)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None]
    assert (got[0].host, got[0].path, got[4].host, got[5].path) == ("a.example.com", "/en/1", "", "")
    assert url_filter.Segmenter({"cheap": 9, "bets": 9, "he": 2}).split("cheapbets") == ["cheap", "bets"]


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, None, None), (4, "u", ""), (None, "v", "é" * 300_000)]
    pages = warc.with_record_types(spark.createDataFrame(rows, "page_id long, url string, html string"))
    archives = warc.write_monolithic(pages, f"file://{tmp_path}/stream").checkpoint()
    back = {r.key: r for r in warc.read_records(warc.normalise(archives, f"file://{tmp_path}/records")).collect()}
    assert [(back[k].record_type, back[k].refers_to) for k in (1, 2, 3, 4)] == [
        ("response", None), ("revisit", 1), ("response", None), ("revisit", 3)]
    assert back[None].payload.decode() == rows[-1][2] and back[2].payload_bytes == 4


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    learned = docs.where(~jobs.held_out())
    found = language_id.identify(docs, language_id.learn_dictionaries(learned)).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where(jobs.held_out()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = quality_model.train_on(learned, labels.where(~jobs.held_out()))
    scored = quality_model.score(docs, model).join(labels, "doc_id").where(jobs.held_out())
    assert scored.agg(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.93


def test_score_does_not_depend_on_other_rows(spark):
    texts = ["good", "bad words", "a", "", "b", " left", "right ", "é", "xy", None, "good words here", "zz top"]
    random = np.random.default_rng(3)
    model = quality_model.QualityModel(random.normal(0, 3, quality_model.BUCKETS).astype(np.float32), 0.1)
    for rows in (list(enumerate(texts)), list(enumerate(texts))[::-1]):
        for row in quality_model.score(frame(spark, rows).coalesce(1), model).collect():
            found, _ = quality_model.features(np.frombuffer((row.text or "").encode(), np.uint8))
            logit = model.weights[found].sum(dtype=float) / max(1, len(found)) + model.bias
            assert row.score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_languages_of_many_copies_are_learned(spark):
    rows = [(lang, f"{lang} text number {i}") for lang in ("aa", "bb", "cc") for i in range(3) for _ in range(300)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert set(language_id.learn_dictionaries(docs, max_rows=6)) == {"aa", "bb", "cc"}


def test_odd_and_empty_tables(spark):
    docs, none = frame(spark, ODD, extra=True), frame(spark, [])
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert quality_model.score(docs, quality_model.train([], [])).where("score = 0.5").count() == len(ODD)
    assert suffix_dedup.remove_repeats(none).count() == simhash.near_duplicate_groups(none, 3, 3).count() == 0
    assert personal_data.redact_texts(none, personal_data.learn(none)).count() == 0


def test_bpe_forgets_words_without_losing_any(spark):
    ranks = jobs.tokenizer_ranks()
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [f"word{i % 7} other{i % 5} more{i}" for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    encode = byte_bpe.encode(rows, ranks, decoded="decoded", keep_text=False, most_words=6)
    for row in encode.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]


def test_bpe_merges_words_of_any_length_in_rank_order():
    ranks = jobs.tokenizer_ranks()
    library = tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    random = np.random.default_rng(2)
    # made-up words, up to many times the length that is merged in a matrix
    words = ["".join(random.choice(list("abeinrt é語"), length)) for length in [*range(1, 150), 3000] for _ in range(3)]
    found = byte_bpe.RankMap(ranks).encode([word.encode() for word in words])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode_ordinary(word) for word in words]


def test_bpe_takes_one_step_over_the_texts(spark, capsys):
    byte_bpe.encode(frame(spark, ODD), jobs.tokenizer_ranks(), decoded="decoded").explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "lambda" not in plan


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # made-up contact data
    texts = ["mail a@b.co or c.d@e.org now", "ring +49 30 1234567 or +1 (555) 010-9999", "host 10.0.0.1, 300.1.1.1", None, "none", "pay 4111 1111 1111 1111"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone").collect()
    assert [tuple(row) for row in rows] == [(2, 0, 0, 0), (0, 0, 0, 2), (0, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 1, 0)]
