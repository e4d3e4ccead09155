"""The training-data operators against brute force, round trips and planted rows. All texts are made up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import (contamination, jobs, language, line_dedup, packing, quality, simhash, token_counts, token_files, tokens,
                         toxicity, warc)
from cadenza.llm.components import connected_components

WORDS = "river stone amber quiet lantern meadow copper window harbor violet sparrow timber".split()
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, symbol-only and very long texts, copies, and a column named like a result."""
    texts = [None, "", " \n\t ", "!!! ...", "One word.", prose(1, 300), prose(1, 300), prose(2, 30_000), "a  b   c\n \nd é日本 don't", prose(3, 60)]
    rows = [(i, t, "en", None if i % 2 else "web", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def encode():
    encoder = tokens.TokenEncoder(tokens.read_tokenizer())
    return lambda text: np.array(encoder.whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")


def test_token_ids_equal_whole_text_encoding():
    encoder = tokens.TokenEncoder(tokens.read_tokenizer(), max_words=200)
    rng = random.Random(4)
    parts = ["a", "b ", "  ", " ", "\n", ".", ",", "é", "1", "'s", " the", "\t", "The", "　", "!!"]
    for _ in range(10):
        texts = [None, "", *["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(200)]]
        ids, at = encoder.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert ids[at[i]:at[i + 1]].tolist() == encoder.whole.encode(text or "", add_special_tokens=False).ids


def test_word_pieces_are_the_greedy_longest(spark, docs):
    rng = random.Random(2)
    for _ in range(50):
        pieces = {bytes([b]) for b in range(256)} | {"".join(rng.choice("abc") for _ in range(rng.randint(2, 6))).encode() for _ in range(12)}
        words = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 25))) for _ in range(40)]

        def greedy(word):
            n = 0
            while word:
                word = word[max(k for k in range(1, len(word) + 1) if word[:k].encode() in pieces):]
                n += 1
            return n

        assert token_counts.count_pieces(pa.array(words), token_counts.build_trie(sorted(pieces))).tolist() == [greedy(w) for w in words]
    found = {r.doc_id: r for r in token_counts.count_tokens(docs).collect()}
    assert found[0].n_tokens == found[2].n_tokens == 0 and found[7].n_words == 30_000 and found[5].n_tokens == found[6].n_tokens


def test_packing_keeps_every_token_once(docs, encode):
    rows = packing.pack_documents(docs, length=128).toPandas().sort_values(["doc_id", "start"])
    for doc in docs.collect():
        own = rows[rows.doc_id == doc.doc_id]
        assert b"".join(own.token_ids) == encode(doc.text).tobytes()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(encode(doc.text))}
    ordered = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (ordered.cumsum() - ordered.transform(lambda x: x) == rows.sort_values(["sequence_id", "offset"]).offset).all()
    assert ordered.sum().max() <= 128


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(100):
        places = np.append(0, np.cumsum(rng.integers(1, 6, 12)))
        costs = rng.integers(0, 9, 13)
        best = {0: 0}
        for j in range(1, 13):
            best[j] = min(best[i] + int(costs[j]) + packing.SEQUENCE_COST + (0 if (n := int(places[j] - places[i])) in (4, 8) else 10 - n)
                          for i in range(j) if places[j] - places[i] <= 10)
        cuts = packing.choose_cuts(places, costs, 10, (4, 8))
        cost = {int(p): int(c) for p, c in zip(places, costs, strict=True)}
        assert sum(cost[b] + packing.SEQUENCE_COST + (0 if b - a in (4, 8) else 10 - b + a) for a, b in zip(cuts, cuts[1:], strict=False)) == best[12]


def test_token_files_round_trip(spark, docs, encode, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"))
    blocks, frequencies = (spark.read.parquet(str(tmp_path / "files" / x)) for x in ("blocks", "frequencies"))
    start = 0
    found = {r.doc_id: r for r in token_files.read_token_files(blocks, frequencies).collect()}
    for doc in sorted(docs.collect()):
        ids = encode(doc.text)
        assert (found[doc.doc_id].start, bytes(found[doc.doc_id].token_ids)) == (start, ids.tobytes())
        start += len(ids)


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([centres, *[centres ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 63, (6, 2))]]))
    root = np.arange(len(values))
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)
    root = simhash.join_pairs(root, *near.T)
    links = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long"), 3)
    found = {r.node: r.component for r in connected_components(links).collect()}
    names = [found.get(int(v), int(v)) for v in values.view(np.int64)]
    assert [[x == y for y in names] for x in names] == (root[:, None] == root).tolist()


def test_copies_and_wordless_texts_share_a_group(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[6].component_id == 5 and {found[i].component_id for i in (0, 1, 2)} == {0} and found[0].fingerprint == 0


def test_contained_items(spark):
    item = prose(50, 40)
    rows = [(1, prose(9, 9000) + " " + item.upper() + " " + prose(10, 9000)), (2, prose(11, 500)), (3, None), (4, " ".join(item.split()[:20])), (5, item)]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = contamination.find_contained(spark.createDataFrame(rows, "doc_id long, text string"), items, block_items=2)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (5, 7)}


def test_repeated_passages_stay_once(spark):
    passage = prose(70, 60)
    rows = [(1, prose(71, 90) + "\n" + passage), (2, passage + "\n" + prose(72, 50)), (3, prose(73, 40)), (4, None), (5, passage), (6, "")]
    source = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_words", F.lit("x"))
    found = {r.doc_id: r for r in line_dedup.remove_repeats(source).collect()}
    assert found[1].text == rows[0][1] and found[3].text == rows[2][1] and found[4].text is None and found[6].text == ""
    assert passage[:200] not in found[2].text and rows[1][1].split("\n")[1][:100] in found[2].text and len(found[5].text.split()) < 9


def test_short_passages_are_found_in_any_surroundings(spark):
    """Two sentences of 20 to 39 words in all, between other text; every other copy has a blank line between them."""
    rng = random.Random(8)
    rows, passages = [], []
    for i in range(60):
        n = rng.randint(20, 39)
        words = [f"{rng.choice(WORDS)}{i}x{j}" for j in range(n)]
        cut = rng.randint(3, n - 3)
        first, second = " ".join(words[:cut]) + ".", " ".join(words[cut:]) + "."
        passages.append((first, second))
        for copy in range(2):
            before, after = (f"Text {100 * i + copy} {side} {prose(1000 * i + 10 * copy + k, 7)}." for k, side in enumerate(("before", "after")))
            rows.append((2 * i + copy, f"{before}\n{first}\n{chr(10) * (copy * i % 2)}{second}\n{after if i % 3 else ''}"))
    found = {r.doc_id: r for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (first, second) in enumerate(passages):
        assert found[2 * i].text == rows[2 * i][1]
        assert first not in found[2 * i + 1].text and second not in found[2 * i + 1].text
        assert found[2 * i + 1].removed_words == len(f"{first} {second}".split())


def test_fingerprints_by_hand():
    texts = [None, "", "One", "one TWO", "a b c", *(prose(i, 40).upper() for i in range(20)), "É é  x\ty\x0bz é É x"]
    found = simhash.fingerprints(pa.array(texts, pa.string()), 3)
    for text, fingerprint in zip(texts, found.tolist(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert fingerprint == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_leaked_items_equal_a_comparison_of_all_pairs(spark):
    items = [(i, prose(500 + i, 12 + i)) for i in range(20)] + [(90, None), (91, "short item"), (92, "...")]
    rows = []
    for i in range(120):
        words = prose(i, 150).split()
        if i % 2:
            own = items[i % 20][1].split()
            words[40:40] = own[: len(own) * (5 + i % 6) // 10]
        rows.append((i, " ".join(words)))

    def shingles(text):
        words = [w.strip(".").lower() for w in (text or "").split()]
        words = [w for w in words if w]
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    expected = {(d, i) for d, text in rows for i, item in items if (own := shingles(item)) and len(own & shingles(text)) >= 0.8 * len(own)}
    found = contamination.find_contained(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert expected and {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_repeats_equal_a_search_through_all_windows(spark):
    """Every window of pieces with 20 words or more that an earlier place has must be gone, and no piece may get lost."""
    rng = random.Random(12)
    stock = [" ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(rng.randint(3, 12))) + "." for _ in range(60)]
    texts = ["\n".join(rng.choice(stock) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    rows = [*enumerate(texts), (500, prose(1, 60)), (500, prose(2, 60)), (None, texts[3])]
    found = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.text for r in found if r.doc_id in (500, None)} == {prose(1, 60), prose(2, 60), texts[3]}

    def windows(text):
        pieces = text.split("\n")
        for i in range(len(pieces)):
            stop = next((j for j in range(i + 1, len(pieces) + 1) if sum(len(p.split()) for p in pieces[i:j]) >= 20), None)
            if stop:
                yield i, stop, tuple(pieces[i:stop])

    seen, kept = set(), {r.doc_id: r.text for r in found}
    for i, text in enumerate(texts):
        pieces = text.split("\n")
        gone = {k for a, b, own in windows(text) if own in seen or seen.add(own) for k in range(a, b)}
        left = [p for p in kept[i].split("\n") if p]
        assert len(left) <= len(pieces) - len(gone)
        if not gone:
            assert kept[i] == text
    assert {p for t in kept.values() for p in t.split("\n")} >= {p for t in texts for p in t.split("\n")}


def test_pipeline_tells_rows_without_own_ids_apart(spark, tmp_path):
    item, passage = prose(90, 30), prose(91, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def texts(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
        return sorted(r.text for r in stage(spark, docs, str(tmp_path)).collect())

    a, b, c = prose(92, 80), prose(93, 80), prose(94, 80)
    assert texts(corpus_pipeline.keep_one_of_near_duplicates, [(None, a, "en"), (None, a, "en"), (5, b, "en"), (5, b, "en"), (6, c, "en")]) == sorted([a, b, c])
    assert texts(corpus_pipeline.drop_benchmark_leaks, [(None, f"{a} {item}", "en"), (None, b, "en"), (5, f"{b} {item}", "en"), (5, c, "en")]) == sorted([b, c])
    assert texts(corpus_pipeline.keep_known_languages, [(None, "12 34", "en"), (None, a, "en"), (5, "--- 5", "en"), (5, b, "en")]) == sorted([a, b])
    found = texts(corpus_pipeline.cut_repeated_passages, [(None, f"{a}\n{passage}", "en"), (5, f"{passage}\n{b}", "en"), (5, c, "en"), (None, passage, "en")])
    assert c in found and sum(passage in t for t in found) == 1


def test_pipeline_keeps_own_columns_named_like_results(spark, tmp_path):
    item, passage = prose(90, 30), prose(91, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    own = ["row", "score", "accepted", "repeat_runs", "lang_pred", "removed_words", "component_id", "doc", "column1"]
    rows = [(1, prose(92, 80)), (2, prose(92, 80)), (3, f"{prose(94, 80)}\n{passage}"), (4, f"{passage}\n{prose(95, 80)}"), (5, f"{prose(96, 80)} {item}"), (6, "12 34"), (7, passage)]
    docs = spark.createDataFrame([(i, t, "en", *[0] * len(own)) for i, t in rows], "doc_id long, text string, lang string, " + ", ".join(f"{c} int" for c in own)).repartition(2)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    found = {r.doc_id: r for r in docs.collect()}
    assert set(found) == {1, 3, 4} and passage in found[3].text and passage not in found[4].text
    assert all(r[c] == 0 for r in found.values() for c in own)
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()} == {1, 3, 4}


def test_every_language_is_learned(spark):
    """250 made-up languages of one word each, the last with three texts among thousands."""
    names = [f"l{i:03}" for i in range(250)]
    rows = [(i, (chr(0x4E00 + k) * 4 + " ") * 8, names[k]) for i, k in enumerate([k for k in range(249) for _ in range(12)] + [249] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs, epochs=12, learning_rate=0.5)
    found = language.predict_language(docs, model)
    assert model.languages == names
    assert found.where("lang = lang_pred").count() > 0.95 * len(rows) and found.where("lang = 'l249' and lang_pred = lang").count() == 3


def test_toxicity_of_odd_texts_and_gradients(spark, docs):
    model = toxicity.train_toxicity_model(docs.limit(0).withColumn("toxic", F.lit(1)))
    found = toxicity.score_toxicity(docs, model, keep=["doc_id"]).collect()
    assert len(found) == 10 and all(0 <= r.score <= 1 for r in found)
    rng = np.random.default_rng(1)
    size, inputs = 3 * toxicity.HIDDEN, toxicity.WORD_DIM + toxicity.CHAR_DIM
    weights = {"attend": rng.normal(0, 1, 2 * toxicity.HIDDEN), "out": rng.normal(0, 1, 2 * toxicity.HIDDEN), "last": np.zeros(1)}
    for way in "FB":
        weights |= {"in" + way: rng.normal(0, 0.5, (inputs, size)), "loop" + way: rng.normal(0, 0.5, (toxicity.HIDDEN, size)), "bias" + way: np.zeros(size)}
    x, label = rng.normal(0, 1, (6, inputs)).astype(np.float32), np.array([1, 0, 1])
    windows = rng.integers(0, 7, (3, toxicity.WINDOW))

    def loss(w):
        logit = toxicity.window_logits(w, x, windows).astype(np.float64)
        return (np.log1p(np.exp(logit)) - label * logit).mean()

    grad, _ = toxicity._gradients(weights, x, windows, label)
    for name in weights:
        step = rng.normal(0, 1, weights[name].shape)
        step *= 0.01 / np.linalg.norm(step)
        slope = (loss(weights | {name: weights[name] + step}) - loss(weights | {name: weights[name] - step})) / 2
        assert slope == pytest.approx((grad[name] * step).sum(), abs=2e-5)


def test_quality_measures(docs):
    found = {r.doc_id: r for r in quality.apply_quality_rules(docs).collect()}
    assert len(found) == 10 and found[0].base_failed and not found[0].kept and found[9].kept
    text = "x|y z\nx|y z\n\n a b c d e f g h\na b c d e f g h"
    n_words, chars, symbols, lines, repeats = (a[0].as_py() for a in quality.text_measures(pa.array([text])))
    assert (n_words, chars, symbols, lines, repeats) == (20, len(re.sub(r"\s", "", text)), 2, 1, 16)


def test_many_bad_texts_do_not_widen_the_limits(spark):
    """A fifth of each group's texts are made-up tables with a bar between words."""
    rows = [(i, prose(i, 80), "en", "web" if i % 2 else "forum") for i in range(400)]
    rows = [(i, t.replace(" ", " | ") if i % 10 in (0, 1) else t, lang, source) for i, t, lang, source in rows]
    found = quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == {i for i in range(400) if i % 10 in (0, 1)}


def test_language_and_toxicity_learn_planted_signs(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["shre", "undt", "olf"]}
    rows = []
    for i in range(400):
        lang = "ab"[i % 2] * 2
        words = ["".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(50)]
        if i % 4 < 2:
            words[rng.randrange(50)] = "grumbl" + rng.choice(["ox", "ed", "ing"])
        rows.append((i, " ".join(words), lang, int(i % 4 < 2)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    found = language.predict_language(test, language.train_language_model(train.drop("toxic"), epochs=2))
    assert found.where("lang = lang_pred").count() == 100
    scored = toxicity.score_toxicity(test, toxicity.train_toxicity_model(train.drop("lang"), epochs=6))
    assert scored.where("(score >= 0.7) = (toxic = 1)").count() >= 95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict_language(odd, language.train_language_model(train.drop("toxic"), epochs=1)).collect()} == {"und"}


def test_archives_round_trip_and_look_up(spark, tmp_path):
    rows = [(1, "https://www.example.org/a?b=1#top", "<p>same</p>"), (2, "http://example.org/", "<p>same</p>"), (3, None, None), (4, "not a url\r\nX: 1", "é\r\n\r\nz")]
    path = str(tmp_path / "archive")
    directory = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_captures(directory, path).collect()}
    assert (found[1].record_type, found[1].refers_to, found[2].record_type) == ("revisit", 2, "response")
    assert bytes(found[4].payload).decode() == "é\r\n\r\nz" and found[3].payload_bytes == 0
    assert [r.page_id for r in warc.read_captures(directory, path, "https://www.example.org/a?b=1").collect()] == [1]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    model = language.train_language_model(none)
    for found in (packing.pack_documents(none), simhash.near_duplicates(none), contamination.find_contained(none, items), line_dedup.remove_repeats(none),
                  quality.apply_quality_rules(none), language.predict_language(none, model), token_counts.count_tokens(none)):
        assert found.count() == 0


def test_jobs_cover_every_document(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    packed = jobs.pack_documents(spark, odd)
    assert packed.select("doc_id").distinct().count() == n
