"""Corpus operators on small made-up rows, against plain versions of what they compute."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from dockflow.llm import (
    chat_format, decontamination, lempel_ziv_dedup, line_dedup, occurrences, packing, quality_classifier, quality_rules,
    simhash_dedup, suffix_dedup, token_files, tokenize,
)
from dockflow.llm.common import settled
from dockflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, items string, verdict string"
WORDS = [a + b + c for a in "bdfklmnprst" for b in "aeiou" for c in ("", "n", "r", "sh", "tion")]


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def corpus() -> list[tuple]:
    """Copies, a near copy, shared passages, and odd rows: null, empty, blank, long, ties and unusual white space."""
    shared, long = sentence(1, 60), sentence(2, 4000)
    texts = [
        f"{sentence(3, 30)}\n{shared}", f"{shared} {sentence(4, 30)}", sentence(5, 80), sentence(5, 80), None, "", " \n\t ",
        "one", "One", long, f"{long} end", f"Ünïcode {shared}\r\n\x0btail x", "a\n" * 300, sentence(5, 79) + " changed",
    ]
    return [(i * 3, text, "en" if i % 2 else None, "taken", "taken") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture
def small_blocks(monkeypatch):
    """Many blocks and buckets, also for little text."""
    for module in (suffix_dedup, lempel_ziv_dedup):
        monkeypatch.setattr(module, "in_blocks", lambda d, i, t: occurrences.in_blocks(d, i, t, 5_000))
        monkeypatch.setattr(module, "bucket_count", lambda n: 3)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return tokenize.broadcast_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_ids(vocabulary, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return [*Tokenizer.from_str(vocabulary.value).encode(text or "", add_special_tokens=False).ids, 0]


def test_components_of_chains_hubs_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (10, 11), (11, 10)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 140)}}


def test_trie_join_finds_all_pairs_within_the_distance():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 60, np.uint64)
    keys = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 63, 60, np.uint64)) for _ in range(5)]))
    a, b = simhash_dedup.trie_links(keys, None, 0, 2)
    close = np.bitwise_count(keys[:, None] ^ keys) <= 2
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(close, 1)))))


def test_near_duplicate_groups_link_as_all_pairs_do(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash_dedup.fingerprint_links, "__defaults__", (2,))  # several subtries
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    group = {i: i for i in found}
    for _ in found:  # the plain way: hand the smallest id along every link
        for i, (x, _) in found.items():
            group[i] = min(group[j] for j, (y, _) in found.items() if ((x ^ y) % 2**64).bit_count() <= 2)
    assert {i: c for i, (_, c) in found.items()} == group
    assert found[12] == found[15] == found[18] == (0, 12) and group[9] == 6 and group[24] == 21


def test_repeated_strings_match_a_plain_search(docs, small_blocks):
    texts = {i: (t or "").encode() for i, t, *_ in corpus()}
    starts = Counter(t[p : p + 200] for t in texts.values() for p in range(len(t) - 199))
    found = suffix_dedup.repeated_strings(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        text, cut = texts[row.doc_id], set()
        for p in range(len(text) - 199):
            if starts[text[p : p + 200]] > 1:
                cut.update(range(p, p + 200))
        assert row.kept == bytes(b for p, b in enumerate(text) if p not in cut)
        assert sum(s.end - s.start for s in row.spans) == len(cut) and row.n_bytes == len(text)


def test_difference_cover_has_every_difference():
    assert {(a - b) % suffix_dedup.PERIOD for a in suffix_dedup.COVER for b in suffix_dedup.COVER} == set(range(suffix_dedup.PERIOD))


def test_shared_passages_match_a_plain_search(docs, small_blocks):
    words = {i: (t or "").encode().split() for i, t, *_ in corpus()}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for p in range(len(w) - 12):
            first.setdefault(tuple(w[p : p + 13]), i)
    for row in lempel_ziv_dedup.shared_passages(docs).collect():
        own, cut = words[row.doc_id], set()
        for p in range(len(own) - 12):
            if first[tuple(own[p : p + 13])] < row.doc_id:
                cut.update(range(p, p + 13))
        assert row.kept == b" ".join(w for p, w in enumerate(own) if p not in cut).decode() and row.n_words == len(own)


def test_encoder_equals_encoding_whole_texts(vocabulary):
    rng = random.Random(3)
    odd = ["".join(rng.choices("ab.,' \n\t\r1é 　\x1ć½<|>", k=rng.randrange(25))) for _ in range(3000)]
    odd += ["<|endoftext|> a", "two  blanks", sentence(8, 50), ""]
    encode = tokenize.encoder(vocabulary)
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(vocabulary.value).encode_batch(odd, add_special_tokens=False)
    for _ in range(2):  # with and without remembered words
        assert [np.frombuffer(x, "<u4").tolist() for x in encode(odd)] == [w.ids for w in whole]


def test_packing_places_every_token_once(docs, vocabulary):
    rows = packing.pack(docs, vocabulary, capacity=512).collect()
    for i, text, *_ in corpus():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = token_ids(vocabulary, text)
        assert b"".join(r.tokens for r in own) == np.array(ids, "<u4").tobytes()
        assert [r.length for r in own[1:]] == [512] * (len(own) - 1) and [r.start for r in own][:1] == [0]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512


def test_best_fit_takes_the_fullest_bin_and_closes_it_first():
    bins = packing.BestFit(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 6)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0)]
    # One of the two bins with 6 places taken was closed, as the fullest; the other one takes the next piece.
    assert [bins.place(4), bins.place(4)] == [(0, 6), (2, 5)]


def test_token_files_round_trip_and_checksums(spark, docs, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 2000)  # several files
    files = token_files.write_tokens(docs, vocabulary, str(tmp_path / "tokens"))
    place = 0
    for row, (i, text, *_) in zip(sorted(token_files.read_tokens(files).collect()), corpus()):
        ids = token_ids(vocabulary, text)
        assert tuple(row) == (i, place, np.array(ids, "<u4").tobytes())
        place += len(ids)
    data = bytearray(token_files.encode_file([1], [np.arange(5000, dtype="<u4").tobytes()]))
    data[-1] ^= 1  # deliberately damaged
    with pytest.raises(token_files.DamagedFile):
        list(token_files.decode_file(bytes(data)))


def test_lines_keep_one_occurrence_of_each_group(spark):
    line, other = sentence(11, 60), sentence(12, 60)
    near = line.replace(line.split()[30], line.split()[30] + "s", 1)
    rows = [(1, f"{line}\nshort one"), (2, f"{other}\n{line.upper()}!\nshort one"), (3, near), (4, None), (5, ""), (6, other), (None, "x")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (f"{line}\nshort one", 0), 2: (other, 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("", 1), None: ("x", 0)}


def test_lines_with_one_word_replaced_are_near_copies(spark):
    rows = []
    for i in range(90):
        words = sentence(2000 + i, (7, 27, 60)[i % 3]).split()
        # The replaced word is short, so that the edit similarity stays above 0.8 in a line of seven words.
        rows += [(2 * i, " ".join([*words[:3], "ba", *words[4:]])), (2 * i + 1, " ".join([*words[:3], "du", *words[4:]]))]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.where("removed_lines = 1").collect()} == {2 * i + 1 for i in range(90)}


def plain_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_equals_the_plain_table():
    source = random.Random(5)
    for _ in range(500):
        a, b = ("".join(source.choices("abé", k=source.randrange(12))) for _ in "ab")
        assert line_dedup.edit_distance(a, b) == plain_edit_distance(a, b)


def test_similar_lines_of_any_length_are_found(spark):
    """At least 0.9 of the pairs that a comparison by edit similarity links, at each length, and no other."""
    source, texts, pairs = random.Random(6), [], {}
    for size in (6, 9, 12, 15, 18, 40):
        for _ in range(40):
            line = source.choices(WORDS, k=size)
            edited = [source.choice(WORDS) if source.random() < 0.12 else w for w in line]
            left, right = " ".join(line), " ".join(edited)
            if plain_edit_distance(left, right) <= 0.2 * max(len(left), len(right)):
                pairs[len(texts) + 1] = size
            texts += [left, right]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id for r in line_dedup.without_repeated_lines(docs).where("removed_lines = 1").collect()}
    assert cut <= set(pairs)
    found, all_of = Counter(pairs[i] for i in cut), Counter(pairs.values())
    assert all(found[size] >= 0.9 * all_of[size] for size in all_of), (found, all_of)


def test_short_lines_go_as_exact_copies_only(spark):
    chinese = "今天下午我们一起去公园散步然后回家吃饭"
    rows = [(1, "Read more\n---\n我喜欢苹果"), (2, "read more!\n---\n我喜欢香果"), (3, "Read mole"), (4, chinese), (5, chinese.replace("公园", "公司")), (6, "我喜欢苹果")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "---\n我喜欢香果", 3: "Read mole", 4: chinese, 5: "", 6: ""}


def test_small_partitions_do_not_cost_sequences(spark, vocabulary):
    source = random.Random(8)
    texts = [(i, sentence(3000 + i, source.randrange(20, 900))) for i in range(400)]
    packed = packing.pack(spark.createDataFrame(texts, "doc_id long, text string").repartition(32), vocabulary)
    total = packed.agg(F.sum("length").alias("tokens"), F.countDistinct("sequence_id").alias("sequences")).first()
    assert total.sequences <= 1.02 * -(-total.tokens // 2048) + 1


def test_benchmark_items_are_found_also_when_edited(spark):
    item, other = sentence(21, 60), sentence(22, 40)
    edited = item.split()
    edited[5] = "changed"
    rows = [(1, f"{sentence(23, 50)} {item.upper()}, {sentence(24, 50)}"), (2, " ".join([sentence(25, 20), *edited])), (3, sentence(26, 100)), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r["items"] for r in decontamination.with_items(docs, benchmark).collect()}
    assert found == {1: [1], 2: [1], 3: [], 4: [], 5: []}
    assert decontamination.with_items(docs, benchmark.limit(0)).where(F.size("items") > 0).count() == 0


def test_short_benchmark_items_are_found_inside_documents(spark):
    benchmark = spark.createDataFrame([(1, "Name three primes"), (2, "水的沸点是多少度？"), (3, "你好吗？"), (4, "three primes name")], "item_id long, text string")
    rows = [(1, f"{sentence(31, 20)} name three primes, {sentence(32, 20)}"), (2, "老师今天问我们：水的沸点是多少度。没有人知道答案"), (3, "他说你好吗，然后走了"), (4, "name three"), (5, "three primes")]
    found = decontamination.with_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r.doc_id: r["items"] for r in found.collect()} == {1: [1], 2: [2], 3: [3], 4: [], 5: []}


def test_classifier_learns_from_weak_labels(spark):
    """Accuracy on documents whose curated labels it does not see; made-up insults mark abuse."""
    rng, rows = random.Random(5), []
    for i in range(900):
        text, kind = sentence(1000 + i, 60), i % 6
        if kind == 0:
            text = " ".join(w + rng.choice(("###", "$$$", "%%%")) for w in text.split())
        if kind == 1:
            text = text.replace(" ", f" {rng.choice(('nastyword', 'vilename'))} ", 3)
        rows.append((i, text, int(kind != 0), int(kind == 1)))
    rows.append((900, None, None, None))
    every = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    found = quality_classifier.judged(every.select("doc_id", "text"), every.where("doc_id % 2 = 0 or doc_id % 5 = 1").drop("text"))
    kept = {r.doc_id: r.verdict.kept for r in found.collect()}
    unseen = [r for r in rows[:900] if r[0] % 2 and r[0] % 5 != 1]
    assert kept[900] and np.mean([kept[i] == (bool(good) and not toxic) for i, _, good, toxic in unseen]) > 0.95


def test_capitals_are_counted_over_the_whole_text():
    text = "aB" * 3000 + "ÉéЖ1 _" * 10
    assert quality_classifier.letter_counts(text) == (6030, 3020)
    assert quality_classifier.shape(text)["capitals"] == 3020 / 6030


def test_quality_rules_count_and_reject_junk(spark):
    junk = " ".join(f"{w}~^ก" for w in sentence(7, 80).split())
    rows = [(i, sentence(100 + i, 90), "en") for i in range(60)] + [(60, junk, "en"), (61, "a b c " * 30, None), (62, None, None), (63, "x\nx\n#", "en")]
    model = quality_rules.broadcast_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: r for r in quality_rules.judged_by_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[i].kept for i in range(60)) >= 58 and not found[60].kept and not found[60].base_failed
    assert found[61].base_failed and found[61].n_repeat_words == 90
    assert tuple(found[62])[1:7] == (0, 0, 0, 0, 0, True) and tuple(found[63])[1:6] == (3, 3, 1, 1, 0)


def test_bands_of_a_length_come_in_gradually(spark):
    seen = [None, 1, 39, 40, 4000]
    rows = spark.createDataFrame([(n, None if n is None else [0.0, 1.0], [1.0, 3.0]) for n in seen], "seen long, own array<double>, every array<double>")
    found = {r.seen: r.band for r in rows.select("seen", quality_rules.blended(F.col("own"), F.col("every"), F.col("seen")).alias("band")).collect()}
    assert found[None] == [1, 3] and found[40] == [0.5, 2]
    assert found[1][0] > 0.95 and 0.5 < found[39][0] < 0.51 and found[4000][0] < 0.01


def test_transcripts_get_their_speakers_back(spark):
    # Made-up chat turns; one speaker marker is missing.
    text = "User: How do I start?\n\nAssistant: Press the button.\nThen wait.\n\nAnd if it fails?\n\nAssistant: Call <|user|> support."
    found = chat_format.chats(spark.createDataFrame([(1, text)] * 20 + [(2, None), (3, "")], "id long, text string"), "id").collect()
    assert [(m.role, m.text) for m in found[0].messages] == [
        ("user", "How do I start?"), ("assistant", "Press the button.\nThen wait."), ("user", "And if it fails?"), ("assistant", "Call <|user|> support."),
    ]
    assert found[0].chat.count("<|user|>") == 2 and all(r.messages == [] and r.chat == "" for r in found if r.id > 1)


def test_turns_keep_indentation_and_paragraphs(spark):
    # Made-up chat turns.
    code = "**Try** this:\ndef f(x):\n    y = x + 1\n\n    return y"
    text = f"User: How do I add one?\n\nAssistant: {code}\n\nUser:     indented\n\nAssistant: Fine."
    found = chat_format.chats(spark.createDataFrame([(1, text)] * 20, "id long, text string"), "id").first()
    assert [m.text for m in found.messages] == ["How do I add one?", code, "    indented", "Fine."]
    assert f"<|assistant|>\n{code}\n<|end|>" in found.chat


def test_empty_tables_give_empty_results(spark, docs, vocabulary, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        simhash_dedup.near_duplicate_groups(none), suffix_dedup.repeated_strings(none), lempel_ziv_dedup.shared_passages(none),
        packing.pack(none, vocabulary), line_dedup.without_repeated_lines(none), quality_classifier.judged(none, labels),
        token_files.read_tokens(token_files.write_tokens(none, vocabulary, str(tmp_path))), chat_format.chats(none, "doc_id"),
    ):
        assert result.count() == 0


def test_line_dedup_stores_few_bytes_per_line(spark, monkeypatch):
    """Stored tables hold no blocks, which take several times the room of all else that is known of a line."""
    stored = []
    monkeypatch.setattr(line_dedup, "settled", lambda df: stored.append(len(df.columns)) or settled(df))
    rows = [(i, f"{sentence(70 + i, 12)}\n{sentence(70, 12)}") for i in range(3)]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.removed_lines for r in found.collect()} == {0: 1, 1: 1, 2: 1}
    assert max(stored) <= 4
