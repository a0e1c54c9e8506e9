"""Vector and page operators against brute force and hand-written pages (all made up)."""

from __future__ import annotations

import time
from itertools import product

import numpy as np

from lessonbook.llm import languages, neighbours, pivots, wrappers

VECTORS = "vec_id long, embedding array<float>, label int"
PAGES = "page_id long, url string, html string"
ODD = [(901, None, 1), (902, [0.0] * 16, 1), (903, [float("nan")] + [1.0] * 15, 1), (904, [None] + [1.0] * 15, 1)]


def vectors():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 16))
    x[100:160] = x[0] + draw.normal(size=(60, 16)) * 0.08
    x[160:170] = x[1]
    return x.astype(np.float32).astype(float)


def test_near_duplicate_vectors_match_brute_force(spark):
    x, label = vectors(), np.arange(300) % 2
    rows = [(k, x[k].tolist(), int(label[k])) for k in range(300)] + ODD + [(905, x[1].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    for list_size in (20, 5_000):
        found = pivots.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), 16, list_size=list_size)
        found = {r["vec_id"]: r for r in found.collect()}
        assert len(found) == len(rows)
        assert sum(found[k]["n_links"] for k in range(300)) >= 0.95 * near.sum()
        assert all(found[k]["n_links"] <= near[k].sum() for k in range(300))
        assert [found[k]["component_id"] for k in range(160, 170)] == [1 if k % 2 else 160 for k in range(160, 170)]
        assert all(found[k]["kept"] and not found[k]["n_links"] for k in range(901, 906))
    assert pivots.near_duplicate_vectors(spark.createDataFrame([], VECTORS), 16).count() == 0


def test_nearest_neighbours_are_exact_distances_with_high_recall(spark):
    x = vectors()
    rows = spark.createDataFrame([(k, x[k].tolist(), 0) for k in range(300)] + ODD, VECTORS)
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 10 = 0"), 5, 16).toPandas()
    hits = 0
    for query in range(0, 300, 10):
        apart = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        mine = found[found["query_id"] == query].sort_values("rank")
        assert (mine["score"].to_numpy() == apart[mine["vec_id"]]).all() and len(mine) == 5
        assert list(zip(mine["score"], mine["vec_id"])) == sorted(zip(mine["score"], mine["vec_id"]))
        hits += len(set(mine["vec_id"]) & set(np.lexsort((np.arange(300), apart))[:5]))
    assert hits >= 0.9 * 150


def test_likely_steps_cross_the_nearest_borders_first():
    for place in (np.array([0.1, 0.45, 0.8]), np.array([0.5, 0.5, 0.0])):
        every = [np.array(step) for step in product((-1, 0, 1), repeat=3)]
        costs = sorted(sum(np.where(step < 0, place, np.where(step > 0, 1 - place, 0)) ** 2) for step in every)
        steps = neighbours.likely_steps(place, 100)
        assert len({tuple(step) for step in steps.tolist()}) == 27 and not steps[0].any()
        found = (np.where(steps < 0, place, np.where(steps > 0, 1 - place, 0)) ** 2).sum(axis=1)
        assert np.allclose(found, costs) and (neighbours.likely_steps(place, 5) == steps[:5]).all()


def test_repeated_and_odd_queries_get_the_same_neighbours(spark):
    x = vectors()[:60]
    rows = [(k, x[k].tolist(), 0) for k in range(60)] + [(None, x[0].tolist(), 0)] + ODD
    once, twice = (neighbours.nearest_neighbours(table, table.where("vec_id is null or vec_id in (0, 7, 901, 903)"), 5, 16)
                   for table in (spark.createDataFrame(rows, VECTORS), spark.createDataFrame(rows * 2, VECTORS)))
    found = sorted(map(tuple, once.collect()))
    assert [(row[0], row[1]) for row in found] == [(query, rank) for query in (0, 7) for rank in range(1, 6)]
    assert sorted(map(tuple, twice.collect())) == found


def test_far_queries_and_small_tables_get_all_their_neighbours(spark):
    x = vectors()
    x[:40] *= 30
    rows = spark.createDataFrame([(k, x[k].astype(np.float32).tolist(), 0) for k in range(300)], VECTORS)
    x = x.astype(np.float32).astype(float)
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id < 40"), 5, 16, bucket_size=100, block=15).toPandas()
    assert (found.groupby("query_id").size() == 5).all() and found["query_id"].nunique() == 40
    few = neighbours.nearest_neighbours(rows.where("vec_id % 50 = 0"), rows.where("vec_id = 0"), 10, 16).toPandas()
    apart = {k: np.sqrt(((x[k] - x[0]) ** 2).sum()) for k in range(50, 300, 50)}
    assert few.sort_values("rank")["vec_id"].tolist() == sorted(apart, key=apart.get)


PAGE = """<!DOCTYPE html><html lang="en"><head><title>T</title><style>p{}</style></head><body>
<div class="cookie-notice">We use cookies</div><nav><ul><li>Home<li>About</ul></nav>%s
<aside>More</aside><div id="comments"><p>Nice!</p></div><footer>(c)</footer></body></html>"""


def test_an_id_on_many_vectors_is_one_neighbour(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(81, 16)) * 0.1 + 1
    ids = np.array([0] + [5] * 30 + list(range(100, 150)))
    x[1:31] = x[0] + draw.normal(size=(30, 16)) * 0.001
    x = x.astype(np.float32).astype(float)
    rows = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, x)], VECTORS)
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id = 0"), 10, 16).toPandas().sort_values("rank")
    nearest = {}
    for i, apart in zip(ids[1:].tolist(), np.sqrt(((x[1:] - x[0]) ** 2).sum(axis=1))):
        nearest[i] = min(apart, nearest.get(i, np.inf))
    assert found["vec_id"].tolist() == sorted(nearest, key=nearest.get)[:10]


def test_main_text_leaves_out_all_around_the_article(spark):
    article = PAGE % ("<article><header><h1>A &amp; B</h1></header><script>x='<p>no</p>'</script><p>One\n two<p>Three"
                      "<form>Sign up</form></article>")
    plain = PAGE % "<div class='body'><p>First <b>story</b> of the day</p><p>goes on</p></div>"
    pages = [(1, "https://a.example/1", article), (2, "https://b.example/1", plain), (3, None, None), (4, "bad url", ""),
             (5, "https://b.example/2", plain.replace("story", "tale")), (5, "https://b.example/2", "<p>cut off &am")]
    found = wrappers.extract_main_text(spark.createDataFrame(pages, PAGES)).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [
        (1, "A & B\nOne two\nThree"), (2, "First story of the day\ngoes on"), (3, ""), (4, ""),
        (5, "First tale of the day\ngoes on"), (5, "cut off &am")]
    assert wrappers.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_a_script_ends_at_its_own_end_tag():
    page = "<body><SCRIPT async>for(i=0;i<n;i++)f(i)</Script ><title>a<b</title><article><p>All of it</p></article>%s</body>"
    for last in ("", "<style>p<a{}", "<script src='x.js'/>"):
        assert wrappers.main_text(page % last, None) == "All of it"
    assert wrappers.main_text("<script src='x.js'/><p>One</p><scripted>two", None) == "One\ntwo"


def test_long_pages_are_read_once():
    for page in ("i<n " * 250_000, 'i<n "' * 200_000 + ">", "<!--" * 250_000, "<p title='" * 100_000):
        start = time.perf_counter()
        wrappers.read_blocks(page)
        assert time.perf_counter() - start < 1


def test_the_host_tells_where_the_article_is(spark):
    # On one page the list of links is longer than the article; the other pages show which of the two changes.
    links = "<section>" + " ".join(f"Invented link {k}." for k in range(30)) + "</section>"
    pages = [(k, "https://host.example/x", f"<body>{links}<div><p>Story {k}. {'Words of it. ' * (1 if k == 1 else 90)}</p></div></body>")
             for k in range(1, 9)]
    found = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert found[1] == "Story 1. Words of it."
    assert "Invented link" in wrappers.main_text(pages[0][2], None)


def test_lists_and_tables_stay_with_the_text_beside_them():
    steps = "<li>Take a large bowl<li>Stir for ten minutes"
    for part in ("<ul>%s</ul>", "<table><tr><td>%s</table>", "<section>%s</section>", "<div>%s</div>"):
        page = "<body><div>Menu</div><div><div><p>Intro</p>" + part % steps + "</div></div></body>"
        other = page.replace("Intro", "Preface").replace("bowl", "pan")
        host = wrappers.align(*[wrappers.wrapper_of(wrappers.read_blocks(html)) for html in (page, other)])
        text = wrappers.main_text(page, wrappers.text_regions(host))
        assert text.split("Menu\n")[-1].startswith("Intro\nTake a large bowl") and text.endswith("ten minutes")
    apart = "<body><div><div><p>Intro</p></div><ul>" + steps + "</ul></div></body>"
    assert wrappers.main_text(apart, None).startswith("Intro\nTake")


def test_names_of_whole_pages_and_articles_do_not_hide_them():
    page = "<body class='has-sidebar'><article class='post comments-open'><p>Text</p><div class='comments'>No</div></article>"
    assert wrappers.main_text(page, None) == "Text"
    assert wrappers.main_text("<body class='has-sidebar'><p>Text</p></body>", None) == "Text"


def test_wrappers_fold_repeats_and_mark_options():
    one = wrappers.wrapper_of([("nav", "menu"), ("main", "a"), ("main", "b"), ("main", "c")])
    both = wrappers.align(one, wrappers.wrapper_of([("nav", "menu"), ("div", "extra"), ("main", "d")]))
    assert [(path, fixed is None, optional, repeated) for path, fixed, optional, repeated, _ in both] == [
        ("nav", False, False, False), ("div", False, True, False), ("main", True, False, True)]


def test_language_comes_from_text_and_else_from_other_signs(spark):
    english, german = "the cat and the dog went through the night", "der hund und die katze gingen durch die nacht"
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    page = "<html lang='%s'><article><p>%s</p></article></html>"
    pages = [(k, f"https://h.example/en/{k}", page % ("en", english)) for k in range(5)]
    pages += [(k, f"https://g.example/de/{k}", page % ("de", german)) for k in range(5, 10)]
    pages += [(10, "https://g.example/de/10", page % ("de", "")), (11, "https://h.example/de/1", page % ("en", german * 3)),
              (12, None, None)]
    found = {r["page_id"]: r["lang"] for r in languages.identify_languages(
        spark.createDataFrame(pages, PAGES), labelled).collect()}
    assert [found[k] for k in range(12)] == ["en"] * 5 + ["de"] * 7 and found[12] in ("en", "de")
    none = languages.identify_languages(spark.createDataFrame(pages, PAGES), labelled.limit(0))
    assert {r["lang"] for r in none.collect()} == {None}


def test_a_rare_language_is_known_from_one_document(spark):
    rows = [(f"the cat and the dog went through night {k}", "en") for k in range(300)] + [("der hund und die katze", "de")]
    langs, letters = languages.learn_letters(spark.createDataFrame(rows, "text string, lang string"), most_rows=5)
    assert langs == ["de", "en"] and letters.shape == (2, languages.TRIPLES)
