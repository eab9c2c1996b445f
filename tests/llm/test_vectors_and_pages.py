"""Vector codes, whitening and page text against plain versions on small made-up rows."""

import hashlib
import math

import numpy as np
import pytest

from docsort.llm import html_text, jobs, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with repeats, ties, labels that are null, and vectors that are null or not finite."""
    random = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in random.normal(0, 0.12, 64)], int(i % 3) if i % 7 else None) for i in range(300)]
    rows += [(300 + i, rows[5][1], 1) for i in range(40)] + [(None, rows[8][1], 2)]
    rows += [(400, None, 1), (401, [], 1), (402, [None] + [0.0] * 63, 1), (403, [math.nan] * 64, 1), (404, [math.inf] * 64, None), (405, [0.5] * 32, 1)]
    return rows


@pytest.fixture(scope="module")
def tables(spark, vectors, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(vectors, SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def usable(rows):
    return [row for row in rows if row[1] and len(row[1]) == 64 and all(x is not None and math.isfinite(x) for x in row[1])]


def test_codes_equal_a_plain_search_over_all_entries(spark, tables, vectors):
    rows = usable(vectors)
    whole = {i: np.array([math.floor(256 * x) for x in row[1]]).reshape(16, 4) for i, row in enumerate(rows)}
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0]))[:64]
    books = [[whole[i][part].tolist() for i in first] for part in range(16)]

    def nearest(part, values):
        errors = [sum((int(a) - b) ** 2 for a, b in zip(values, entry)) for entry in books[part]]
        return errors.index(min(errors)), min(errors)

    for _ in range(2):
        chosen = {(i, part): nearest(part, whole[i][part])[0] for i in whole for part in range(16)}
        for part in range(16):
            for entry in range(64):
                mine = [whole[i][part] for i in whole if chosen[i, part] == entry]
                if mine:
                    books[part][entry] = [int(sum(column)) // len(mine) for column in zip(*mine)]
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    expected = []
    for i, row in enumerate(rows):
        found = [nearest(part, whole[i][part]) for part in range(16)]
        expected.append((row[0], "".join(f"{code:02x}" for code, _ in found), sum(error for _, error in found), row[2]))
    by_label = {label: sum(e[2] for e in expected if e[3] == label) for label in {e[3] for e in expected}}
    expected = [(key, code, error, by_label[label], digest) for key, code, error, label in expected]
    got = [tuple(row) for row in jobs.compress_embeddings(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_the_trie_finds_what_a_full_search_finds():
    random = np.random.default_rng(1)
    parts, counts, place = vector_codes.distinct_parts(random.integers(-9, 9, (30_000, 4)))
    entries = random.integers(-9, 9, (20, 4))
    assert len(parts) > 5_000 and counts.sum() == len(place) == 30_000  # more than one subtree
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    choice, distance = vector_codes.nearest_entries(parts, entries)
    assert (choice == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_bit_planes_give_exact_products():
    rows = np.random.default_rng(2).integers(-(2**40), 2**40, (100, 5))
    assert whitening.cross_products(rows).tolist() == (rows.astype(object).T @ rows.astype(object)).tolist()
    assert whitening.cross_products(np.full((3, 2), 7)).tolist() == [[147, 147], [147, 147]]


def test_whitened_components_have_unit_covariance_over_the_distinct_vectors(spark, tables, vectors):
    rows = usable(vectors)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in row[1]] for row in rows])
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    got = jobs.whiten_embeddings(spark, tables).collect()
    assert len(got) == 16 * len(rows) and {row.n for row in got} == {n}
    assert {row.component for row in got} == set(range(1, 17)) and max(row.identity_error for row in got) < 1e-6
    expected = (x - fitted.mean(axis=0)) @ directions[:, :16] / np.sqrt(values[:16])
    by_key = {(row.vec_id, row.component): row for row in got}
    for i, row in enumerate(rows):
        for component in range(1, 17):
            mine = by_key[row[0], component]
            assert mine.deviation == int(((n * x[i] - sums) ** 2).sum())
            assert abs(abs(mine.whitened) - abs(expected[i, component - 1])) < 1e-6
            assert mine.explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)


def test_vectors_that_span_little_and_tables_without_vectors(spark, tmp_path):
    frame = spark.createDataFrame([(1, [0.0, 1.0], "a"), (2, [1.0, 0.0], "b"), (3, [1e15, 0.0], "c")], "whitened long, x array<double>, deviation string")
    model = whitening.fit_whitening(frame.limit(2), "x")
    assert len(model.eigenvalues) == 1 and model.n == 2  # a line has one direction
    row = whitening.whiten(frame.limit(2), model, "x", "w", "d").orderBy("whitened").first()
    assert abs(row.w[0]) == pytest.approx(1) and row.deviation == "a"
    assert whitening.whiten(frame, model, "x", "w", "d").where("w is null or d is null").select("whitened").collect() == [(3,)]
    spark.createDataFrame([(1, None, 1)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whiten_embeddings(spark, str(tmp_path)).collect() == [] == jobs.compress_embeddings(spark, str(tmp_path)).collect()


# Made-up pages.
PAGES = [
    (
        """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookie-notice">We use cookies, as all do, for many purposes.</div><nav><ul><li><a href="/">Home</a></ul></nav>
        <div class="page with-sidebar"><div class="entry"><h2>A  title</h2><p>One, two and three make a paragraph of some length.
        <p>Fish &amp; chips cost &pound;5,<br>no more.<ul><li>first<li>sec<b>ond</b></ul><div class="ad">Buy, buy, buy now, it is cheap.</div></div>
        <div class="sidebar"><p>Read this, that, and all of the other things as well.</p></div></div>
        <form><p>Your name, please, and your address, too.</p></form><section id="comments"><p>I like it, really, very much, more than ever.</p></section>
        <footer>&copy; us</footer></body></html>""",
        "A title One, two and three make a paragraph of some length. Fish & chips cost £5, no more. first second",
    ),
    ("<body><article><header><h1>Head</h1></header><section><p>Short.</p></section><section><p>"
     + "Much longer, with commas, and so on. " * 9 + "</p></section></article><p>Out</p>", "Head Short. " + ("Much longer, with commas, and so on. " * 9).strip()),
    ("plain &lt;text&gt; < and no markup", "plain <text> < and no markup"),
    ("<div class='menu'>all there is</div>", "all there is"),
    ("<p>cut off <a href='x", "cut off"), ("<!-- only a comment", ""), ("", ""), (None, ""),
]


def test_page_text(spark):
    frame = spark.createDataFrame([(i, html, "taken") for i, (html, _) in enumerate(PAGES)], "i int, html string, text string")
    got = frame.select("i", html_text.extract_text("html").alias("found")).orderBy("i").collect()
    assert [row.found for row in got] == [text for _, text in PAGES]


def test_long_and_deep_pages_take_linear_time():
    assert len(html_text.main_text("<p>a, b" * 50_000)) == 5 * 50_000 - 1
    for piece in ("<div>", "a<", "<a x='", "<li>x</q>", "<td></td><div>", "<!-- "):
        html_text.main_text(piece * 50_000)
