"""Each job against a plain Python version, an exact round trip or known answers."""

from __future__ import annotations

import hashlib
import random
import re
import resource
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revora.llm import (
    chat_windows, decontamination, language_id, line_dedup, near_dedup, packing, quality_rules, sharding, url_filter,
    weak_labels,
)
from revora.llm.graph import connected_components
from revora.llm.tokens import encoder
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_match_brute_force(docs, no_docs):
    by_id = defaultdict(list)
    for r in docs.collect():
        by_id[r.doc_id].append(shingles(r.text))
    ids = [i for i in by_id if i is not None]
    edges = [
        (a, b) for a in ids for b in ids for x in by_id[a] for y in by_id[b]
        if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y)
    ]
    expected = components(ids, edges)
    for part_shingles in (near_dedup.PART_SHINGLES, 100):  # whole groups, and groups in parts
        found = near_dedup.near_duplicates(docs, part_shingles).collect()
        assert len(found) == docs.count()
        for r in found:
            assert r.component_id == expected.get(r.doc_id)
            assert r.kept == (r.doc_id == r.component_id)
            assert r.n_shingles in {len(s) for s in by_id[r.doc_id]}
    assert expected[41] == expected[40] == 3 and expected[46] == 45
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_one_link_joins_two_families_compared_in_parts(spark):
    # Made-up texts of one-letter words. From one stage to the next eight of 100
    # words change, so only neighbours link; the middle two have one text each.
    rows = []
    for pair in range(12):
        for stage, copies in enumerate((120, 1, 1, 120)):
            words = [chr(0x4E00 + 200 * pair + i + 100 * (i < 8 * stage)) for i in range(100)]
            rows += [(len(rows) + k, " ".join([*words, str(k)]), pair) for k in range(copies)]
    texts = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, pair INT")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(texts, 8000).collect()}
    assert found == {doc_id: 242 * pair for doc_id, _, pair in rows}


def test_one_link_joins_two_families_after_a_single_hub():
    stages = [range(8 * k, 8 * k + 60) for k in range(4)]
    sets = [np.array([*s, 1000 + i], np.uint64) for s, copies in zip(stages, (30, 1, 1, 30)) for i in range(copies)]
    assert len(near_dedup.links(sets, np.arange(62), hubs=1)) == 61


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(chain, "a BIGINT, b BIGINT")).collect()}
    assert found == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_packing_round_trip(docs, no_docs, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    expected = Counter()
    for r in docs.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [0]
        expected[r.doc_id, tuple(ids)] += 1
    pieces = packing.tokenize(docs, tokenizer, length=256).cache()
    placed = packing.assign_sequences(pieces, length=256)
    by_doc, used = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        by_doc[r.doc_id].append(r)
        assert r.length == len(r.ids) <= 256 and (r.piece == 0 or r.length == 256)
    for (doc_id, ids), _ in expected.items():
        assert any(list(ids[r.start : r.start + r.length]) == r.ids for r in by_doc[doc_id])
    assert sum(r.length for rows in by_doc.values() for r in rows) == sum(len(k[1]) * n for k, n in expected.items())
    for r in placed.collect():
        used[r.sequence_id].append((r.offset, r.length))
    for spans in used.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    lengths = [n for s in used.values() for _, n in s]
    assert len(used) <= max(-(-sum(lengths) // 256), sum(2 * n > 256 for n in lengths)) + 2
    built = packing.sequences(placed, pieces).collect()
    assert {r.sequence_id: len(r.ids) for r in built} == {k: sum(n for _, n in s) for k, s in used.items()}
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


def test_ids_equal_the_tokenizer(tokenizer):
    own, unchanged = encoder(tokenizer), Tokenizer.from_file(tokenizer)
    odd = ["", " ", "a  b", "x\n\n y", "don't 'S 12½", "é́ ñ", "<|endoftext|>", "ends <|endoftext|> here", "a\x1cb \x85c", "a  b", "\U0001f600 ok"]
    for text in [*odd, prose(1, 50)]:
        expected = unchanged.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == expected


def test_local_search_saves_a_bin():
    sizes = np.array([6, 6, 5, 4, 4, 5])
    wasteful = [[0], [1], [2, 3], [4, 5]]
    better = packing.improve(wasteful, sizes, 10)
    assert len(better) == 3 and sorted(i for b in better for i in b) == list(range(6))
    assert all(sizes[b].sum() <= 10 for b in better)


def test_many_pieces_of_equal_or_few_lengths_pack_within_seconds():
    rng = np.random.default_rng(3)
    cases = [np.full(32_768, 3), np.full(32_768, 1000), rng.integers(1025, 2048, 8000), rng.integers(1, 30, 32_768)]
    for sizes, fewest in zip(cases, (49, 16_384, 8000, None)):
        began = time.process_time()
        bins = packing.improve(packing.best_fit(sizes, 2048), sizes, 2048)
        assert time.process_time() - began < 30
        assert len(bins) == (fewest or -(-int(sizes.sum()) // 2048))
        assert sorted(i for b in bins for i in b) == list(range(len(sizes))) and all(sizes[b].sum() <= 2048 for b in bins)


def test_search_saves_what_plain_placement_wastes():
    """Items cut from full bins, so that the fewest bins are known."""
    rng = np.random.default_rng(5)
    cuts = [np.diff(np.r_[0, np.sort(rng.choice(np.arange(1, 2048), 4, replace=False)), 2048]) for _ in range(2000)]
    sizes = rng.permutation(np.concatenate(cuts))
    placed = packing.best_fit(sizes, 2048)
    assert len(packing.improve(placed, sizes, 2048)) <= 2002 < len(placed)


def test_shards_are_even_gapless_and_shuffled(docs, no_docs):
    named = docs.withColumns({"rows": F.lit(1), "bucket": F.lit("x"), "shard": F.lit(9)})
    found = sharding.shuffle_into_shards(named, shards=7, bucket_bytes=4000)
    assert found.columns == [*docs.columns, "rows", "bucket", "shard", "slot"]
    rows = found.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert order != sorted(order)
    assert found.select("doc_id", "shard", "slot").exceptAll(
        sharding.shuffle_into_shards(named, shards=7, bucket_bytes=4000).select("doc_id", "shard", "slot")
    ).isEmpty()
    assert sharding.shuffle_into_shards(no_docs).count() == 0


def test_repeated_lines_go_after_their_first_occurrence(spark):
    texts = {
        1: "a\nb\nc\nd",
        2: "x\na\n\n b \nc\ny",    # a, b, c again, around a blank line
        3: "a\nb\nz",              # only two lines in common
        4: "q\nq\nq\nq\nq",        # overlaps its own first occurrence
        5: "a\nb\nc\nd",           # a whole copy
        6: "short", 7: "short", 8: None, 9: "",
    }
    docs = spark.createDataFrame([(k, t, 0, "k") for k, t in texts.items()], "doc_id INT, text STRING, removed INT, key STRING")
    found = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {
        1: (texts[1], 0), 2: ("x\ny", 4), 3: (texts[3], 0), 4: ("q\nq\nq", 2), 5: ("", 4),
        6: ("short", 0), 7: ("", 1), 8: (None, 0), 9: ("", 0),
    }


def test_language_of_held_out_texts(docs, no_docs):
    known = docs.where("lang is not null and n_chars > 100 and doc_id % 4 < 2")
    model = language_id.fit(known)
    found = language_id.identify_languages(docs.where("doc_id is null or doc_id % 4 >= 2"), model).collect()
    for r in found:
        assert 0 <= r.lang_score <= 1
        if r.text is None or not any(map(str.isalpha, r.text)):
            assert (r.lang_pred, r.lang_score) == ("und", 0.0)
        elif r.lang and r.n_chars > 100 and r.doc_id < 40:
            assert r.lang_pred == r.lang
    unseen = docs.sparkSession.createDataFrame([(1, "fensterchen briefen"), (2, "gardening windowed")], "doc_id INT, text STRING")
    assert [r.lang_pred for r in language_id.identify_languages(unseen, model).orderBy("doc_id").collect()] == ["bb", "aa"]
    nothing = language_id.identify_languages(docs, language_id.fit(no_docs))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_benchmark_passages_are_found_despite_edits(spark, docs):
    item = "A lantern hung beside the quiet harbour while nineteen sailors counted their silver coins before dawn."
    edited = item.upper().replace("QUIET", "QUET").replace(" ", "  ")
    made = [(1, f"{prose(1, 60)} {item} {prose(2, 60)}"), (2, prose(3, 40) + edited), (3, prose(4, 200)), (4, item[:40]),
            (5, None), (6, "")]
    texts = spark.createDataFrame(made, "doc_id BIGINT, text STRING")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "tiny"), (13, prose(77, 30))], "item_id BIGINT, text STRING")
    for block_chars in (decontamination.BLOCK_CHARS, 60):
        found = {r.doc_id: r for r in decontamination.benchmark_matches(texts, bench, block_chars).collect()}
        assert set(found) == {1, 2} and {r.item_id for r in found.values()} == {10}
        assert made[0][1][found[1].start : found[1].end].strip(" .") == item.strip(" .")
        assert found[1].edits == 0 < found[2].edits + 1
        clean = decontamination.without_benchmark_passages(texts.withColumn("x", F.array(F.lit(1))), bench, block_chars)
        assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]


def test_benchmark_windows_are_found_with_all_edits_allowed():
    letters = "qwertyuiopasdfghjklzxcvbnm0123456789"
    full = (letters + letters[::-1])[:64]
    for item, places in ((full, (10, 21, 32, 43, 54)), (letters[:33], (11, 22)), (letters[:26], (8, 17))):
        copy = "".join("-" if i in places else c for i, c in enumerate(item))
        index = decontamination.index_windows([(1, item)])
        found = list(decontamination.find(pa.array([f"some words {copy} and more"]), index))
        assert {f[0] for f in found} == {0} and min(f[4] for f in found) == len(places)


def test_phrase_shared_by_many_benchmark_items(spark):
    """Memory and time stay bounded, and the one item that is there is found."""
    phrase = "Choose the correct answer to the question below: "
    rng = random.Random(1)
    items = [(i, phrase + "".join(rng.choices("abcdefghij ", k=80))) for i in range(20_000)]
    index = decontamination.index_windows(items)
    text = phrase * 20 + items[777][1] + " " + phrase * 5
    before, began = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, time.process_time()
    found = {index.items[m[1]] for m in decontamination.find(pa.array([text]), index)}
    assert found == {777}
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1_000_000  # kB
    assert time.process_time() - began < 60


def test_benchmark_search_equals_trying_every_place():
    """Against the edit distance of each window to every part of the text."""
    rng = random.Random(6)
    letters = "abcdef "

    def nearest(window, text):
        cost = [0] * (len(text) + 1)
        for i, c in enumerate(window, 1):
            row = [i]
            for j, d in enumerate(text, 1):
                row.append(min(cost[j] + 1, row[-1] + 1, cost[j - 1] + (c != d)))
            cost = row
        return min(cost)

    items = ["".join(rng.choice(letters) for _ in range(n)).strip() for n in (30, 64, 64, 90, 140) * 4]
    index = decontamination.index_windows(list(enumerate(items)))
    texts = []
    for item in items:
        part = list(item)
        for _ in range(rng.randint(0, 7)):
            part[rng.randrange(len(part))] = rng.choice(["", "x", "yz"])
        texts.append(f"{prose(len(texts), 8)} {''.join(part)} {prose(len(texts), 5)}")
    found = {(m[0], m[1]) for m in decontamination.find(pa.array(texts), index)}
    expected = set()
    for row, text in enumerate(texts):
        data, bounds, _ = decontamination.normalized(np.frombuffer(text.lower().encode(), np.uint8), np.array([0, len(text)]))
        for w, (length, budget) in enumerate(zip(index.lengths, index.budgets)):
            if nearest(index.texts[w, :length].tobytes(), data.tobytes()) <= budget:
                expected.add((row, w))
    assert len(expected) > 15 and found == expected


def test_short_benchmark_texts_match_whole_words(spark):
    items = [(1, "To be or not!"), (None, "a stitch in time"), (3, "Paris"), (3, None)]
    bench = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    texts = [(1, "to be, or not"), (2, "He had to be or nothing."), (3, "A stitch in time saves nine in Paris."), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id BIGINT, text STRING")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()} == {(1, 1), (3, None)}
    assert decontamination.benchmark_matches(docs.limit(0), bench).count() == 0
    assert decontamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_weak_labels_find_junk_and_abuse(spark):
    junk = [" | ".join(prose(i, 60).split()) + " $$$ ###" * 20 for i in range(30)]
    rude = [prose(i, 60) + " you pathetic idiot" for i in range(100, 130)]  # made up for the test
    good = [prose(i, 80) for i in range(200, 340)]
    rows = [(i, t) for i, t in enumerate([*junk, *rude, *good, None, ""])]
    texts = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(200, 1, 0)], "doc_id BIGINT, quality INT, toxic INT")
    kept = {r.doc_id: r.kept for r in weak_labels.score_documents(texts, weak_labels.train(texts, labels)).collect()}
    assert len(kept) == len(rows)
    assert sum(kept[i] for i in range(60)) <= 3 and sum(kept[i] for i in range(60, 200)) >= 137
    assert weak_labels.score_documents(texts.limit(0), weak_labels.train(texts.limit(0), labels)).count() == 0


def test_abusive_words_are_learned_from_reviews(spark):
    # Made-up insults, on no list; one abusive text is long and has copies.
    insults = ["blorfer", "znakig", "quompel"]
    rude = [f"{prose(i, 30)} {insults[i % 3]} {insults[(i + 1) % 3].upper()}!" for i in range(60)]
    rude += [" ".join(f"rare{k // 26}{chr(97 + k % 26)}x" for k in range(400)) + " blorfer"] * 8
    good = [prose(i, 40) for i in range(200, 400)]
    rows = [(i, t) for i, t in enumerate([*rude, *good, None, ""])]
    texts = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    seen = [(i, 1, int(i < 68)) for i in range(268) if i % 4] + [(None, None, None), (1, 0, None)]
    labels = spark.createDataFrame(seen, "doc_id BIGINT, quality INT, toxic INT")
    assert set(insults) <= set(weak_labels.telling_words(texts, labels))
    assert not {w for i in range(200, 400) for w in prose(i, 40).split()} & set(weak_labels.telling_words(texts, labels))
    kept = {r.doc_id: r.kept for r in weak_labels.score_documents(texts, weak_labels.train(texts, labels)).collect()}
    unseen = [i for i in range(268) if i % 4 == 0]
    assert sum(kept[i] == (i >= 68) for i in unseen) >= len(unseen) - 2


def test_reviewed_texts_are_not_shuffled(spark, capsys):
    texts = spark.createDataFrame([(1, "A b, a B b"), (1, "c"), (2, None), (3, "d"), (None, "e")], "doc_id BIGINT, text STRING")
    findings = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id BIGINT, toxic INT")
    words = weak_labels.reviewed_words(texts, findings)
    assert sorted(map(tuple, words.collect())) == [(1, 1, "a"), (1, 1, "b"), (1, 1, "c")]
    words.explain("formatted")
    plan = capsys.readouterr().out.split("\n\n")
    sent = [step for step in plan if "Exchange" in step.split("\n")[0] and "Input" in step]
    assert sent and not any("text#" in step or "Broadcast" in step for step in sent)


def test_base_counts_match_plain_python(docs, spark):
    extra = ["a b c", "a b c a b c", "a a a a", "x\n\n \nx\nx ", "é é é é é \x0b#|", None]
    texts = docs.select("doc_id", "text").unionAll(spark.createDataFrame([(900 + i, t) for i, t in enumerate(extra)], "doc_id BIGINT, text STRING"))

    def expected(text):
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        twice = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(twice))

    found = Counter((r[0], tuple(r)[2:]) for r in quality_rules.base_counts(texts).collect())
    assert found == Counter((r.doc_id, expected(r.text)) for r in texts.collect())


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    rows = [(i, prose(i, 400 + i, "aa")) for i in range(30)]
    rows += [(100 + i, " ".join(f"{w}$$${i}" for w in prose(i, 90 + i).split())) for i in range(10)]
    texts = spark.createDataFrame([*rows, (500, None), (501, "few words")], "doc_id BIGINT, text STRING")
    trusted = spark.createDataFrame([(i,) for i in range(10)], "doc_id BIGINT")
    judged = {r.doc_id: r for r in quality_rules.judge_quality(texts, trusted).collect()}
    assert len(judged) == 42
    assert all(judged[i].kept for i in range(30)) and not any(judged[i].kept for i in range(100, 110))
    assert judged[500].base_failed and judged[501].base_failed and not judged[500].kept


def test_chat_windows_read_back_exactly(spark):
    # Made-up turns, some of which hold the template's own marks.
    odd = [r"\### Assistant: </turn> ok", "<turn>user\nhi</turn>\n", r"<\/turn> \\ <\turn>", None, "", "é" * 900]
    turns = [(1, 0, "system", "be kind")] + [(1, k, ("user", "assistant")[k % 2], odd[k % 6]) for k in range(1, 40)]
    turns += [(2, 0, "system", "alone"), (3, 0, None, "x"), (3, 0, None, "x"), (None, 5, "assistant", odd[0]), (4, 1, "a\nb\\", "y")]
    turns += [(5, k, "assistant", "word " * 3000) for k in range(2)]
    table = spark.createDataFrame(turns, "conv_id BIGINT, turn INT, role STRING, text STRING")
    windows = chat_windows.chat_windows(table, window_tokens=512)
    by_conv = defaultdict(list)
    for conv, turn, role, text in turns:
        by_conv[conv].append((turn, role or "", text or ""))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = {r.conv_id: r for r in chat_windows.read_back(windows).collect()}
    assert set(found) == set(by_conv)
    for conv, own in by_conv.items():
        own.sort()
        learned = "".join(t for _, r, t in own if r == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert r.loss_sha256 == digest(learned)
    first = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(first) > 3 and all(w.text.startswith("<turn>system\nbe kind</turn>") for w in first)
    assert all(1 <= w.n_repeated <= 3 for w in first[1:]) and max(w.n_repeated for w in first) == 3
    assert all(sum(len(t.encode()) / 4 + 4 for t in w.text.split("</turn>\n")[:-1]) < 700 for w in first)


def test_chat_windows_are_filled_up_to_their_budget(spark):
    # Made-up turns with given token counts: equal ones, mixed ones, and one longer than a window.
    rng = random.Random(2)
    sizes = {1: [50] * 400, 2: [rng.randint(5, 200) for _ in range(500)], 3: [30, 2000, 30, 40], None: [900, 900, 900]}
    rows = [(c, k, "system" if c == 2 and k == 0 else "assistant", f"{n} x", n) for c, s in sizes.items() for k, n in enumerate(s)]
    table = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, size INT")
    windows = chat_windows.chat_windows(table, window_tokens=1000, tokens=F.col("size")).collect()
    filled = defaultdict(list)
    for w in sorted(windows, key=lambda w: w.window):
        filled[w.conv_id].append([int(n) for n in re.findall(r"\n(\d+) x", w.text)])
    assert all(sum(w) <= 1000 for c in (1, 2, None) for w in filled[c])
    assert all(sum(w) >= 800 for c in (1, 2) for w in filled[c][:-1])
    assert filled[3] == [[30], [2000], [30, 40]] and filled[None] == [[900]] * 3


def test_urls_follow_the_longest_rule_then_the_host(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = [
        (1, "http://News.Example.NET/en/1?q=://x/", None, "news.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "http://a.example.net/de/1#y", "", "a.example.net", "/de/1", "net/", "block"),
        (3, "http://a.net", "", "a.net", "", None, "allow"),
        (4, "no url", None, "", "", None, "allow"),
        (5, None, None, "", "", None, "allow"),
        (6, "https://farm.info/1", link.format("bad.net") * 3, "farm.info", "/1", None, "block"),
        (7, "https://fine.info/1", link.format("b.org"), "fine.info", "/1", None, "allow"),
        (8, "https://bad.net/fr/1", "", "bad.net", "/fr/1", "net/", "block"),
        (8, "https://bad.net/fr/1", "", "bad.net", "/fr/1", "net/", "block"),
        (9, "https://b.org/fr/1", "", "b.org", "/fr/1", "org/fr/", "allow"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id BIGINT, url STRING, html STRING")
    rules = spark.createDataFrame(url_filter.RULES, "verdict STRING, rule STRING")
    found = url_filter.judge_pages(table, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, found)) == Counter((p[0], *p[3:]) for p in pages)
    assert url_filter.judge_pages(table.limit(0), rules).count() == 0
