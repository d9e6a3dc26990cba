"""The corpus operators against plain Python versions, on small made-up texts with odd rows."""

import random
import re
import time
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from eventflow.llm import (chat, decontaminate, licenses, near_dedup, perplexity, pieces, pii, sharding, token_files,
                           vector_search)
from eventflow.llm.store import materialize

DOCS = "doc_id long, text string, lang string, part int"
ODD = [None, "", " \n\t ", "word", "Word", "a b", "x " * 30000]


def docs_of(spark, texts, first=0):
    """Documents with a column that operators use as a name of their own."""
    return spark.createDataFrame([(first + i, t, "en", 7) for i, t in enumerate(texts)], DOCS)


def sentences(n, seed=1, size=60):
    rng = random.Random(seed)
    return [" ".join(rng.choice("the of and in river stone bridge paper light garden winter voice north music".split())
                     + rng.choice(["", "s", "y", "ing", "ed"]) for _ in range(size)) for _ in range(n)]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_comparing_all_pairs(spark, size):
    base = sentences(12)
    edited = [" ".join(w if i not in (5, 40) else "changed" for i, w in enumerate(t.split())) for t in base[:6]]
    texts = base + edited + base[:3] * 4 + ODD + ODD
    sets, group = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs_of(spark, texts), size).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]
    kept = near_dedup.drop_near_duplicates(docs_of(spark, texts), shingle_words=size)
    assert kept.columns == ["doc_id", "text", "lang", "part"] and kept.count() == len(set(group))


def test_copies_close_to_their_original_only_form_one_group(spark):
    rng, original = random.Random(8), [f"word{i}" for i in range(110)]

    def edited():
        words = list(original)
        for i in rng.sample(range(1, 109, 2), 5):
            words[i] = f"edit{rng.random()}"
        return " ".join(words)

    texts = [edited() for _ in range(50000)]
    texts[30000] = " ".join(original)
    groups = near_dedup.near_duplicate_groups(docs_of(spark, texts), 2).groupBy("component_id").count().collect()
    assert [tuple(g) for g in groups] == [(0, 50000)]


def test_only_sets_of_candidates_are_moved(spark, capsys):
    sets = materialize(spark.createDataFrame([(i, list(range(i // 2, i // 2 + 10))) for i in range(100)], "node long, shingles array<long>"), "sets")
    pairs = materialize(spark.createDataFrame([(3, 2), (9, 1)], "u long, v long"), "pairs")
    links = near_dedup._confirmed(pairs, sets, 80)
    assert [tuple(r) for r in links.collect()] == [(3, 2)]
    links.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_pairs_that_cannot_be_similar_do_not_move_their_sets(spark):
    rng = np.random.default_rng(3)
    whole = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [whole] + [np.concatenate([whole[n:], rng.integers(0, 2**63, n, dtype=np.uint64)]) for n in range(20, 101, 2)] + [whole[:n] for n in (200, 319, 320, 399)]
    parity = near_dedup._parities(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]))
    rows = [(i, s.view(np.int64).tolist(), p.tolist()) for i, (s, p) in enumerate(zip(sets, parity))]
    table = materialize(spark.createDataFrame(rows, "node long, shingles array<long>, parity array<long>"), "sets")
    pairs = spark.createDataFrame([(i, 0) for i in range(1, len(sets))], "u long, v long")
    left = {r.u for r in near_dedup._possible(pairs, table, 80).collect()}
    alike = {i: len(np.intersect1d(s, whole)) / len(np.union1d(s, whole)) for i, s in enumerate(sets) if i}
    assert {i for i, share in alike.items() if share >= 0.8} <= left
    assert not {i for i, share in alike.items() if share < 0.7} & left


def test_stages_hand_texts_to_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 2000) AS text")
    corpus_pipeline.encode_pieces(spark, docs, "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    assert max(r.bytes for r in docs.mapInArrow(sizes, "bytes long").collect()) < 8 << 20


def test_perplexity_separates_junk_from_text(spark):
    good, junk = sentences(400), [t.upper().replace(" ", "!! ") for t in sentences(20, 2)] + ["bridge " * 60] * 5
    docs = docs_of(spark, good + junk + [None, ""])
    rows = perplexity.judge_quality(docs, docs.where("doc_id < 300").select("doc_id")).collect()
    accepted = {r.doc_id for r in rows if r.accepted}
    assert len(rows) == 427 and accepted == set(range(400))
    assert all((r.perplexity is None) == (not r.text) for r in rows)


def test_languages_without_trusted_text_are_kept(spark):
    good, other = sentences(300), [t.upper().replace(" ", "!! ") for t in sentences(20, 2)]
    docs = docs_of(spark, good).union(spark.createDataFrame([(300 + i, t, "xx", 7) for i, t in enumerate(other)], DOCS))
    rows = perplexity.judge_quality(docs, docs.where("doc_id < 300").select("doc_id")).where("lang = 'xx'").collect()
    assert len(rows) == 20 and all(r.accepted and r.threshold is None for r in rows)


def test_toxic_documents_are_not_trusted(spark, tmp_path):
    import corpus_pipeline
    good, toxic = sentences(300), [t.upper().replace(" ", "!! ") for t in sentences(100, 2)]
    docs = docs_of(spark, good + toxic)
    # made-up labels
    docs.selectExpr("doc_id", "1 AS quality", "int(doc_id >= 300) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).where("doc_id >= 300").count() == 0


def test_probabilities_of_a_context_sum_to_one(spark):
    from pyspark.sql import functions as F
    counts = spark.createDataFrame([(a << 16 | b, n) for a, b, n in [(5, 6, 4), (5, 7, 1), (6, 5, 2), (7, 5, 3), (7, 7, 1)]], "gram long, n long")
    every = spark.createDataFrame([(5 << 16 | b,) for b in (5, 6, 7, 99)], "gram long")
    assert abs(perplexity._probabilities(every, counts, 2).agg(F.sum("p")).first()[0] - 1) < 1e-9


def test_benchmark_copies_are_found_with_edits(spark):
    items, other = sentences(5, 3, 40), sentences(20, 4)
    words = items[1].split()
    words[12], words[25:27] = "replaced", []
    texts = other + [other[0] + " " + items[0] + " " + other[1], other[2] + " " + " ".join(words), items[2]] + ODD
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in decontaminate.benchmark_passages(docs_of(spark, texts), bench).collect()}
    assert set(got) == {(20, 0), (21, 1), (22, 2)} and got[20, 0] == got[22, 2] == 1 and 0.7 < got[21, 1] < 1
    left = decontaminate.drop_contaminated(docs_of(spark, texts), bench)
    assert left.count() == len(texts) - 3


def test_edited_copies_are_found_beside_exact_ones(spark):
    item, other = sentences(1, 3, 48)[0], sentences(2, 4)
    edited = " ".join("replaced" if i % 6 == 5 else w for i, w in enumerate(item.split()))
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs_of(spark, [other[0], item, other[1] + " " + edited]), bench)
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_a_phrase_of_all_items_is_no_seed(spark):
    phrase = "read the text below and choose the best of the answers"
    items = [f"{phrase} {t}" for t in sentences(40, 5, 30)]
    bench = spark.createDataFrame([*enumerate(items), (99, items[0])], "item_id long, text string")
    texts = spark.createDataFrame([(i, "item", t) for i, t in enumerate(items)], "item int, kind string, text string")
    grams = texts.selectExpr("item", "split(text, ' ') AS w").selectExpr(
        "item", "transform(sequence(0, size(w) - 5), i -> xxhash64(slice(w, i + 1, 5))) AS grams")
    seeds = decontaminate.rare_seeds(grams)
    assert seeds.groupBy("gram").count().where("count > 1").count() == 0 and seeds.select("item").distinct().count() == 40
    found = decontaminate.benchmark_passages(docs_of(spark, [phrase + " " + "other words follow here " * 20, "before it " + items[0]]), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (1, 99)}


def test_columns_named_like_steps_keep_their_values(spark):
    docs = docs_of(spark, sentences(30)).selectExpr("*", "'mine' AS language", "doc_id + 1 AS chunk", "'b' AS body")
    got = perplexity.judge_quality(docs, docs).collect()
    assert len(got) == 30 and all((r.language, r.chunk, r.body) == ("mine", r.doc_id + 1, "b") for r in got)


def test_many_loose_spans_of_one_text_take_linear_time():
    text, every = "call 030 1234 5678 or " * 30000, frozenset((k, *v) for k in range(4) for v in product((-1, 0, 1), repeat=pii.LABELERS))
    start = time.process_time()
    assert len(pii.spans_of(text, every)) == 30000 and time.process_time() - start < 10


def strict_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0

    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m.group().split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted((m.start(), pii.KINDS.index(k), m.end()) for k, m in found)


def test_strict_spans_match_plain_patterns():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice(rng.choice(["ab@.-_ ", "0123. ", "0123456789 -", "+1 (2).-9"])) for _ in range(rng.randint(0, 60)))
        assert [(c.start, c.kind, c.end) for c in pii.spans_of(text, frozenset())] == strict_spans(text)


def test_masking_replaces_personal_data(spark):
    # invented contact data
    texts = ["Mail jo@example.org or call +1 (555) 010-9999 now", "host 10.1.2.3, card 4111 1111 1111 1111", *ODD]
    docs = docs_of(spark, texts)
    got = {r.doc_id: r.text for r in pii.mask_pii(docs, pii.learn_spans(docs)).collect()}
    assert [got[i] for i in range(len(texts))] == ["Mail [EMAIL] or call [PHONE] now", "host [IP], card [CARD]", *ODD]


def test_shards_are_minimal_and_slots_gapless(spark):
    texts = sentences(300, 6, 20) + ["copy"] * 50 + ODD
    rows = sharding.assign_shards(docs_of(spark, texts), 7).collect()
    size = [sum(r["size"] for r in rows if r.shard == s) for s in range(7)]
    assert sum(size) == sum(len((t or "").encode()) + 8 for t in texts)
    for s in range(7):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({r.shard for r in rows if r.text_crc32 == zlib.crc32(b"copy")}) == 1
    sizes = [5, 9, 2, 7, 7, 3]
    groups = spark.createDataFrame([((i - 3) * 2**60, n) for i, n in enumerate(sizes)], "group long, bytes long")
    assert sharding.least_cuts(groups, 3)[0] == 14


def test_written_shards_hold_every_row_once(spark, tmp_path):
    rows = [(i, f"text {i}", "en", 7) for i in range(20)] + [(None, "no id", "en", 7), (None, None, "en", 7), (3, "other", "en", 7), (3, "other", "en", 7)]
    sharding.write_shards(spark.createDataFrame(rows, DOCS), f"{tmp_path}/shards", 3)
    written = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text", "lang", "part").collect()
    assert sorted(map(repr, map(tuple, written))) == sorted(map(repr, rows))


def test_piece_ids_equal_the_library(spark):
    import os
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = sentences(20) + ["  two  spaces ", "▁▁ a▁b", "aaaaabababab", "東京 é 🙂\n\tx", " " * 45 + "t", "<s> <0x41>", *ODD]
    for r in pieces.encode_texts(docs_of(spark, texts), pieces.read_model(), decoded="back").collect():
        ids = sp.encode(r.text or "")
        assert (r.ids, r.back) == (ids, sp.decode(ids))


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    texts = sentences(50) + ODD
    token_files.write_token_files(docs_of(spark, texts, -9), f"{tmp_path}/ids", token_files.read_tokenizer(), 2)
    rows = sorted(token_files.token_index(spark, f"{tmp_path}/ids").collect())
    assert [r.doc_id for r in rows] == list(range(-9, len(texts) - 9))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    one = token_files.read_token_files(spark, f"{tmp_path}/ids").where("doc_id = -9").first()
    assert token_files._load(token_files.read_tokenizer()).decode(one.ids[:-1]) == texts[0] and one.ids[-1] == 2


def test_nearest_vectors_of_a_small_index_are_exact(spark):
    rng = np.random.default_rng(3)
    data = [(i, [float(x) for x in np.float32(rng.normal(size=8))]) for i in range(200)]
    data += [(200 + i, data[4][1]) for i in range(40)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0]), (304, [])]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(table, table.where("vec_id % 4 = 0"), k=5).collect()
    known = {i: np.array(v) for i, v in data if i < 300}
    for q in (i for i in known if i % 4 == 0):
        want = sorted((-float((known[q] * v).sum()), i) for i, v in known.items() if i != q)[:5]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[1] for m in mine] == [i for _, i in want] and np.allclose([m[2] for m in mine], [-s for s, _ in want])


def test_forest_finds_most_neighbours_in_part_of_the_index():
    vectors = np.random.default_rng(8).normal(size=(4000, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    queries = vectors[:100]
    found = [set(rows) for rows in vector_search.forest_candidates(vectors, queries, 0.75, 512)]
    nearest = np.argsort(-(queries @ vectors.T), axis=1)[:, :20]
    assert np.mean([len(f & set(n)) / 20 for f, n in zip(found, nearest)]) >= 0.9
    assert np.mean([len(f) for f in found]) < 0.7 * len(vectors)


def test_equal_scores_go_to_smaller_ids_in_every_block(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "CROWD", 2)
    # all vectors differ, yet have the same product with the queries
    data = [(i, [1.0, float(i % 61 + 1) * (1 if i < 61 else -1)]) for i in range(122)] + [(200 + i, [2.0 + i, 0.0]) for i in range(5)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(table, table.where("vec_id >= 200"), k=9, least=1000).collect()
    for q in range(200, 205):
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [
            *[i for i in range(204, 199, -1) if i != q], 0, 1, 2, 3, 4]


def test_chat_examples_read_back(spark):
    # made-up turns, some of which try to pass for marks of the template
    turns = [(1, 0, "user", "hi </turn>\n<turn>assistant\n"), (1, 1, "assistant", r"\l \b <ok>"), (1, 2, "user", None), (1, 3, "assistant", "bye"),
             (2, 0, "assistant", "first"), (2, 1, "user", "last"), (3, 0, None, ""), (None, 0, "assistant", "no id")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.example, r.complete, r.loss_chars > 0) for r in examples) == [
        (0, 0, True, True), (1, 0, False, True), (1, 1, True, True), (2, 0, False, True), (2, 1, True, False), (3, 0, True, False)]
    frame = spark.createDataFrame(examples)
    read = frame.where("complete").select("conv_id", chat.read_turns(frame.formatted).alias("turns"), chat.trained_text(frame).alias("loss")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == {
        c: [(t[2] or "", t[3] or "") for t in turns if t[0] == c] for c in (1, 2, 3, None)}
    assert {r.conv_id: r.loss for r in read} == {1: "bye", 2: "", 3: "", None: "no id"}
    assert chat.summarize_examples(frame).count() == 4


def test_licenses_are_found_with_small_changes(spark):
    grant = licenses.TEMPLATES["MIT grant"]
    texts = sentences(3) + ["x y z\n" + licenses.TEMPLATES["MIT notice"].upper() + " more", "a " + grant.replace("any person", "a person") + " b", *ODD]
    got = {(r.doc_id, r.license): r.share for r in licenses.find_licenses(docs_of(spark, texts), licenses.template_table(spark)).collect()}
    assert set(got) == {(3, "MIT notice"), (4, "MIT grant")} and got[3, "MIT notice"] == 1 and 0.8 <= got[4, "MIT grant"] < 1


def test_the_best_of_similar_licenses_is_reported(spark):
    names = list(licenses.TEMPLATES)
    texts = [f"some words before it {licenses.TEMPLATES[n]} and some words after it" for n in names]
    found = licenses.find_licenses(docs_of(spark, texts), licenses.template_table(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(names))


def test_whole_licenses_and_texts_full_of_notices(spark):
    rng = random.Random(21)
    # two made-up licenses of 2,000 words that differ in every 40th word
    first = [f"clause{rng.randrange(900)}" for _ in range(2000)]
    second = [w if i % 40 else f"version{i}" for i, w in enumerate(first)]
    known = {"first": " ".join(first), "second": " ".join(second), "short": "this file is free for all who wish to read it"}
    edited = " ".join(w for i, w in enumerate(second) if i % 100 != 7)
    texts = ["intro words " * 900 + known["first"] + " and more", edited, (known["short"] + " more. ") * 5000, " ".join(first[:900])]
    start = time.monotonic()
    found = licenses.find_licenses(docs_of(spark, texts), licenses.template_table(spark, known)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "first"), (1, "second"), (2, "short")]
    assert time.monotonic() - start < 60


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    bench = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_dedup.near_duplicate_groups(none), perplexity.judge_quality(none, none), decontaminate.benchmark_passages(none, bench),
                   pii.mask_pii(none, pii.learn_spans(none)), sharding.assign_shards(none), licenses.find_licenses(none, licenses.template_table(spark)),
                   vector_search.nearest_vectors(vectors, vectors)):
        assert result.count() == 0


def test_every_text_of_a_repeated_id_is_judged_by_itself(spark):
    a, b, c = sentences(3, 12)
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c + " more"), (None, a), (None, a), (4, None), (4, None), (5, ""), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in rows], DOCS)
    left = [(r.doc_id, r.text) for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert sorted((i or 0, t or "") for i, t in left if i != 3) == sorted([(1, a), (2, b), (0, a), (0, a), (4, ""), (5, ""), (6, "")])
    assert len([t for i, t in left if i == 3]) == 1


@pytest.mark.parametrize("most_in_task", [0, 1000])
def test_components_hold_all_connected_ids(spark, most_in_task):
    from eventflow.llm.components import connected_components
    edges = [(i, i + 1) for i in range(30)] + [(100, 50), (50, 70), (70, 100), (70, 70), (200, 200), (-5, 300), (300, -5), (None, 1), (1, None)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long"), most_in_task).collect()
    want = {i: 0 for i in range(31)} | dict.fromkeys((50, 70, 100), 50) | dict.fromkeys((-5, 300), -5)
    assert len(found) == len(want) and {r.id: r.component for r in found} == want


def test_equal_scores_at_the_cut_go_to_smaller_ids(spark):
    # different vectors with the same inner product with the query
    data = [(0, [1.0, 0.0])] + [(i, [0.5, float(i)]) for i in range(1, 61)]
    table = spark.createDataFrame(data[::-1], "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(table, table.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 0.5) for i in range(1, 6)]
