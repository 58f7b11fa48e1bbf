"""The text operators against plain-Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import regex
import xxhash
from hypothesis import given, settings, strategies as st

from fairday.llm import (decontaminate, language, line_dedup, main_text, mixing, quality, repeats, rules, simhash,
                         token_counts)
from fairday.llm.components import connected_components
from fairday.llm.suffix_order import sort_strings

SCHEMA = "doc_id long, text string, lang string, source string, h1 string, size string, n string"


def prose(seed: int, n: int, words: str = "abcdefghij") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(words, k=r.randint(2, 7))) for _ in range(n))


def make_docs(spark, texts: dict[int | None, str | None], sources=("a", "b", None)):
    """Documents with extra columns whose names clash with those used inside the operators."""
    rows = [(i, t, "en", sources[k % len(sources)], "x", "y", "z") for k, (i, t) in enumerate(texts.items())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 120)
    out = {0: shared, 1: shared, 2: prose(2, 40) + "\n" + shared + "\n" + prose(3, 40), 3: None, 4: "", 5: "one",
           6: "Same Line here\n\n  same line HERE \nélan vital été", 7: "ÉLAN vital été\nsame line here\nlast own line",
           8: "ab " * 500, 9: prose(4, 3000) + "\n" + shared[50:550], 10: shared.replace("a", "b", 1)}
    return out


def test_lines_stay_only_where_they_come_first(spark, texts):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(low)
    first = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    want = set()
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        want.add((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    docs = make_docs(spark, texts)
    assert {tuple(r) for r in line_dedup.line_report(docs).collect()} == want
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_long_repeats_are_removed_byte_for_byte(spark, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[i:i + 400] for d in data.values() for i in range(len(d) - 399))
    want = {}
    for i, d in data.items():
        gone, reach = [], 0
        for p in range(len(d)):
            if p + 400 <= len(d) and seen[d[p:p + 400]] > 1:
                reach = p + 400
            gone.append(p < reach)
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        want[i] = (len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g))
    docs = make_docs(spark, texts)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
           for r in repeats.remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 2000


@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(max_size=4).map(lambda b: b * 12)))
def test_strings_are_sorted(strings):
    assert [strings[i] for i in sort_strings(strings)] == sorted(strings)


def test_near_duplicates_match_all_pairs(spark, texts):
    def plain(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = {tuple(r) for r in simhash.near_duplicates(make_docs(spark, texts)).collect()}
    assert got == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_close_fingerprints_always_meet(spark):
    r = random.Random(3)
    base = [r.getrandbits(63) for _ in range(60)]
    pairs = [(b, b ^ sum(1 << i for i in r.sample(range(63), 3))) for b in base]
    rows = spark.createDataFrame([(x,) for p in pairs for x in p], "print long")
    found = {frozenset(x) for x in simhash.close_prints(rows).collect()}
    assert found == {frozenset(p) for p in pairs}


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 60), (None, 3), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(2, 31)} | {50: 40, 60: 40}


def test_mix_meets_its_targets(spark):
    texts = {i: prose(i, 1 + i * 7 % 400) for i in range(300)} | {300: None, 301: ""}
    docs = make_docs(spark, texts, ("a", "b", "c", None))
    rows = mixing.mix_documents(docs, slot_words=32).collect()
    source = dict(docs.select("doc_id", "source").collect())
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"] and r["size"] == len((texts[r["doc_id"]] or "").split())
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]], size[source[r["doc_id"]]] = r["target"], r["source_size"]
    assert len(rows) == len(texts) and abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 64 and target[s] <= 2 * size[s] for s in target)
    assert sorted(rows) == sorted(mixing.mix_documents(docs, slot_words=32).collect())


@pytest.fixture(scope="module")
def count():
    return token_counts.token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab1 '\nsre.é", max_size=400), st.lists(st.tuples(
    st.integers(0, 400), st.integers(0, 40), st.text(alphabet="ab1 'sre", max_size=300)), max_size=4))
def test_edited_trees_count_like_new_ones(count, text, edits):
    tree = token_counts.TokenTree(text, count)
    for start, length, new in edits:
        start = min(start, len(text))
        end = min(start + length, len(text))
        text = text[:start] + new + text[end:]
        tree.edit(start, end, new)
        assert tree.text == text and tree.total == token_counts.TokenTree(text, count).total


def test_edits_of_long_runs_and_many_places_count_like_new_trees(count):
    text = "ab " * 3000 + "x" * 4000 + " " * 900 + "it's 12 " * 500
    tree = token_counts.TokenTree(text, count)
    r = random.Random(2)
    for start in sorted(r.sample(range(len(text)), 150), reverse=True):
        end, new = start + r.choice([0, 1, 5, 700]), r.choice(["", "'", " ", "re", "zz " * 400])
        text = text[:start] + new + text[end:]
        tree.edit(start, min(end, len(tree.text)), new)
    fresh = token_counts.TokenTree(text, count)
    assert tree.text == text and tree.pretokens() == fresh.pretokens() and tree.total == fresh.total


def test_an_edit_encodes_only_what_is_near(count):
    tree = token_counts.TokenTree("one two three " * 50_000, count)
    before = tree.encoded
    for start in range(0, 600_000, 6_000):
        tree.edit(start, start + 5, "four")
    assert tree.encoded - before < 100 * 12


def test_masked_counts_equal_counting_the_masked_texts(spark, count):
    # Made-up addresses and numbers.
    texts = {1: "write to a.b@example.com, or call +1 (555) 010-9999 now", 2: "no data", 3: None, 4: "",
             5: "x@example.org " * 300 + "12345678901"}
    docs = make_docs(spark, texts)
    tokens = lambda text: token_counts.TokenTree(text, count).total
    masked = {i: regex.sub(token_counts.PERSONAL, "[removed]", t or "") for i, t in texts.items()}
    got = {r["doc_id"]: r for r in token_counts.count_tokens_after_masking(docs).collect()}
    assert {i: (r["n_tokens"], r["n_tokens_after"]) for i, r in got.items()} == {
        i: (tokens(t or ""), tokens(masked[i])) for i, t in texts.items()}
    assert got[1]["n_edits"] == 2 and got[5]["n_edits"] == 301


def test_stored_trees_take_later_edits(spark, count):
    trees = token_counts.token_trees(make_docs(spark, {1: "one two three", 2: None, 3: "stays"})).checkpoint()
    edits = spark.createDataFrame([(1, 4, 7, "2"), (1, 0, 5, None), (1, 99, 99, " four"), (2, 0, 9, "new"), (7, 0, 1, "x")],
                                  "doc_id long, start int, end int, new string")
    got = token_counts.edit_token_trees(trees, edits).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: "2 three four", 2: "new", 3: "stays"}
    for r in got:
        fresh = token_counts.TokenTree(r["text"], count)
        assert (r["n_tokens"], r["chars"], r["tokens"]) == (fresh.total, *fresh.pretokens())
        assert r["n_reencoded"] == 0 or r["doc_id"] != 3


def test_benchmark_items_are_found_when_retold(spark):
    items = {i: prose(1000 + i, 30, "klmnopqrstu") for i in range(12)}
    retold = items[3].split()
    retold[5], retold[11], retold[20] = "other", "words", "here"
    texts = {i: prose(i, 200, "klmnopqrstu") for i in range(60)} | {60: None, 61: ""}
    texts[7] += " " + items[2].upper() + ". " + prose(7, 50)
    texts[9] = prose(9, 77) + " " + " ".join(retold) + " " + prose(10, 90)
    benchmark = spark.createDataFrame([*items.items(), (99, None)], "item_id long, text string")
    found = decontaminate.find_leaks(make_docs(spark, texts), benchmark, most_common_share=0.05).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(7, 2), (9, 3)}
    assert decontaminate.find_leaks(make_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_without_their_rare_words(spark):
    r = random.Random(8)
    common = [prose(5000 + i, 1, "klmnopqrstu") + "x" for i in range(150)]
    talk = lambda n: r.choices(common, k=n)
    texts = {i: " ".join(talk(200)) for i in range(400)}
    items, want = {}, set()
    for i in range(40):
        words = r.sample(common, 11) + [f"rare{i}{x}" for x in "abcd"]
        r.shuffle(words)
        items[i] = " ".join(words)
        changed = r.sample([k for k, w in enumerate(words) if w.startswith("rare")], 3)
        retold = [talk(1)[0] if k in changed else w for k, w in enumerate(words)]
        texts[i] = " ".join(talk(70 + i) + retold + talk(90))
        want.add((i, i))
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(make_docs(spark, texts), benchmark).collect()}
    assert want <= found and len(found - want) <= 2


def test_copies_without_the_last_sentence_are_found(spark):
    start, end, other = prose(71, 40, "klmnopqrstu"), prose(72, 12, "klmnopqrstu"), prose(73, 12, "klmnopqrstu")
    texts = {i: prose(i, 200, "klmnopqrstu") for i in range(60)}
    texts[5] += f" {start}. {other}. " + prose(74, 50)
    rows = [(1, f"{start}. {end}.", None), (2, f"{start}. {end}.", end)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, answer string")
    found = decontaminate.find_leaks(make_docs(spark, texts), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(5, 1)]  # item 2 has a given answer


def test_long_items_are_found(spark):
    item = prose(81, 1500, "klmnopqrstu")
    texts = {i: prose(i, 200, "klmnopqrstu") for i in range(60)}
    texts[5] += " " + item + " " + prose(82, 50)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontaminate.find_leaks(make_docs(spark, texts), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["common_share"]) for r in found] == [(5, 1, 1.0)]


def test_each_text_is_read_once_for_a_whole_benchmark(spark):
    items = {i: prose(1000 + i, 30, "klmnopqrstu") for i in range(12)}
    texts = {i: prose(i, 200, "klmnopqrstu") for i in range(60)} | {60: None, 61: ""}
    texts[7] += " " + items[2] + " " + prose(7, 50)
    texts[9] += " " + items[3] + " " + prose(9, 50)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    docs = make_docs(spark, texts).mapInPandas(counted, SCHEMA)
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark, most_common_share=0.05, block_items=5).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(7, 2), (9, 3)}
    assert read.value == len(texts)


def test_insults_and_junk_are_graded_down(spark):
    good = {i: prose(i, 80) for i in range(300)}
    toxic = {300 + i: prose(i, 40) + " vile brute " + prose(i + 9, 40) for i in range(60)}  # made-up insults
    junk = {400 + i: " ".join(w + "%%%" for w in prose(i, 60).split()) for i in range(60)}
    docs = make_docs(spark, good | toxic | junk | {500: None})
    learned = [(i, int(i < 400), int(300 <= i < 400)) for i in (good | toxic | junk) if i % 3]
    labels = spark.createDataFrame([*learned, (1000, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in quality.grade_documents(docs, labels).collect()}
    new = [i for i in kept if i % 3 == 0 and i < 500]
    assert len(kept) == 421 and sum(kept[i] == (i < 300) for i in new) >= 0.95 * len(new)
    judged = {r["doc_id"]: r for r in rules.apply_rules(docs, labels).collect()}
    assert all(judged[i]["kept"] for i in good) and not any(judged[i]["kept"] for i in junk)
    assert judged[500]["n_words"] == 0 and judged[500]["base_failed"]


def test_repeated_windows_are_counted():
    assert rules.describe("a b c a b c\nx\nx\n \n \n")[0] == [8, 8, 0, 1, 6]
    assert rules.describe(None)[0] == [0, 0, 0, 0, 0]


def test_languages_are_told_apart(spark):
    rows = [(i, prose(i, 60, "abcdefg" if i % 2 else "qrstuvwé"), "aa" if i % 2 else "qq") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_held_out(docs).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"


def test_article_is_taken_from_its_page():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies on this site and you have to agree to all of that.</div>
    <article><h1>A &amp; B</h1><p>It was  the best<br>of times, it was the worst of times, as they say.<p>Short end.
    <div class="comments"><p>I think that this is the best article that I have read in a year.</p></div></article>
    <form><input name="q">Search the site</form><footer>&copy; all of us</footer></body></html>"""
    assert main_text.main_text(page) == (
        "A & B\n\nIt was the best of times, it was the worst of times, as they say.\n\nShort end.")
    assert main_text.main_text(None) == "" == main_text.main_text("<!-- open")


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><p>{}</p></body></html>",
    "<head><meta charset=utf-8><p>{}",
    "<body><div class='page no-sidebar'><p>{}</p></div></body>",
    "<body><div class='layout--has-sidebar'><p>{}</p></div></body>",
    "<body><div><p class=share>Share<p>{}</div></body>",
    "<body><ul><li class=share>Share<li>{}</ul></body>",
    "<body><ul><li class=share>Share</ul><p>{}</p></body>",
])
def test_text_is_kept_where_tags_are_left_out_or_classes_tell_of_layout(page):
    text = "It was the best of times, it was the worst of times, as they say."
    assert main_text.main_text(page.format(text)) == text


def test_text_alone_finds_the_article(spark):
    pages = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet").collect()
    assert any("<article>" in page["html"] for page in pages)
    for page in pages:
        bare = re.sub(r"</?(?:article|main)\b[^>]*>", "", page["html"])
        assert main_text.main_text(bare) == main_text.main_text(page["html"]) != ""


def test_undecided_blocks_follow_the_nearest_decided_one():
    prose = "It was the best of times, it was the worst of times, as they say."
    table = "17 | 18 | 19 north south east west red green blue black white grey pink brown"
    link = "<div><a href=/x>Somewhere else on this site</a></div>"
    page = f"{link}<div>You are here</div><div>-</div><div>Heading</div><div>{table}</div><div>{prose}</div><div>End</div>{link}<div>Top</div>"
    assert main_text.main_text(page) == "\n\n".join(["Heading", table, prose, "End"])
    assert main_text.main_text(f"<div>{table}</div><div>End</div>") == f"{table}\n\nEnd"
    good, bad, unsure = main_text.GOOD, main_text.BAD, main_text.UNSURE
    assert main_text.inherit([unsure, bad, unsure, good, unsure, unsure, unsure, bad]) == [bad, bad, good, good, good, good, bad, bad]
    assert main_text.inherit([unsure]) == [good] and main_text.inherit([]) == []


def test_lists_inside_page_furniture_stay_furniture():
    inner = "<ul><li>It was the best of times, it was the worst of times, as they say.</ul>"
    assert main_text.main_text(f"<ul><li class=menu>Menu{inner}<p>It is the end of the menu that we have on the page.</ul>") == ""
