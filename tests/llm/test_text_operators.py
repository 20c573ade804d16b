"""Text operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import (
    decontamination,
    id_coding,
    licenses,
    line_dedup,
    packing,
    simhash,
    suffix_dedup,
    token_counts,
    token_files,
    tokens,
    toxicity,
    weighted_sampling,
)

WORDS = "river stone cloud amber field north winter paper silver garden window market bridge".split()


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


TEXTS = {
    1: sentence(1, 60),
    2: None,
    3: "",
    4: sentence(1, 60),  # an exact copy
    5: sentence(1, 60).replace("river", "RIVER") + " end",
    6: " \t\n ",
    7: sentence(2, 30) + "\n" + sentence(3, 12) + "\nshort",
    8: sentence(3, 12) + "\n" + sentence(3, 11) + " changed\nshort",
    9: "é ñ  日本 語\u0085x " * 40,
    10: "ha " * 3000,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", i * 2) for i, t in TEXTS.items()]
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, code string, key long").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary(name)).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_those_of_whole_texts(name, spaces):
    texts = [*TEXTS.values(), " a", "a ", "a  b", "x\0y z", "a <|endoftext|> b", "don't 's"]
    draw, parts = random.Random(7), [" ", "\n", "\t", "\u3000", "\x1c", "\0", "<|endoftext|>", "a", "'s", "é", "漢字", "12", "...", "\u0120"]
    texts += ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(9))) for _ in range(60)]
    ids, counts = tokens.encode_texts(vocabulary(name), pa.array(texts), spaces, 7)
    found = np.split(ids, np.cumsum(counts)[:-1])
    assert [x.tolist() for x in found] == [library_ids(name, t, 7) for t in texts]


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 9000])
def test_id_coding_round_trip(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 65536, n), draw.zipf(1.3, n) % 50000, np.full(n, 65535)):
        payload, sizes, checksums = id_coding.encode_ids(ids.astype(np.uint32))
        assert (id_coding.decode_ids(payload, sizes, checksums, n) == ids).all()


def test_damaged_blocks_are_noticed():
    payload, sizes, checksums = id_coding.encode_ids(np.arange(100, dtype=np.uint32))
    with pytest.raises(ValueError, match="damaged"):
        id_coding.decode_ids(b"\1" + payload[1:], sizes, checksums + (payload[0] == 1), 100)


def test_token_files_give_all_ids_back_in_order(spark, docs, nothing, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", vocabulary("word_bpe_49k.json"), 2)
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, TEXTS.items(), strict=True):
        ids = library_ids("word_bpe_49k.json", text, 2)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(nothing, f"{scratch}/none", vocabulary("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packed_pieces_rebuild_documents(docs, nothing):
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), 1).collect()
    windows = {}
    for doc_id, text in TEXTS.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == library_ids("byte_bpe_50k.json", text, 1)
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for window in windows.values():
        ends = np.cumsum([n for _, n in sorted(window)])
        assert ends[-1] <= 2048 and [at for at, _ in sorted(window)] == [0, *ends[:-1]]
    assert packing.pack_documents(nothing, vocabulary("byte_bpe_50k.json"), 1).count() == 0


def test_windows_rise_when_one_would_overflow():
    found = packing.balanced_windows([6, 6, 6], 10)
    assert sorted(i for w in found for i in w) == [0, 1, 2] and len(found) == 3


def test_token_counts_equal_a_search_for_each_word(docs):
    pieces = {"▁a": -5, "b": -3, "ab": -4, "▁": -2, "a": -3, "▁ab": -7}
    words = sorted(["▁ab", "▁abab", "▁b", "▁", "▁é", "▁aab"])

    def best(word):
        found = [(0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(found[end - 1][0] - 20 * size, found[end - 1][1] - size)]
            ways += [(found[a][0] + pieces[word[a:end]], found[a][1] - 1) for a in range(end) if word[a:end] in pieces]
            found.append(max(ways))
        return -found[-1][1]

    assert token_counts.count_tokens(words, token_counts.piece_trie(pieces), -20) == [best(w) for w in words]
    rows = token_counts.token_counts(docs, vocabulary("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.n_words for r in rows} == {i: len((t or "").split()) for i, t in TEXTS.items()}


def test_passages_equal_brute_force(docs, nothing):
    seen, expected = set(), {}
    for doc_id, text in TEXTS.items():
        data = (text or "").encode()
        windows, gone = [data[k : k + 50] for k in range(len(data) - 49)], bytearray(len(data))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        expected[doc_id] = bytes(c for c, g in zip(data, gone) if not g)
    rows = suffix_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert suffix_dedup.remove_repeated_passages(nothing).count() == 0


def test_many_near_copies_of_a_passage_sort_fast():
    shared = sentence(5, 9)[:56].encode()
    texts = [sentence(i % 5000, 5)[:20].encode() + shared + sentence(i % 70, 5)[:14].encode() for i in range(10_000)]
    docs, earliest = np.arange(len(texts)) // 2, {}
    starts = [(i, k, t[k : k + 50]) for i, t in enumerate(texts) for k in range(len(t) - 49)]
    for i, _, window in starts:
        earliest.setdefault(window, docs[i])
    began = time.process_time()
    found = suffix_dedup.repeated_starts(texts, np.zeros(len(texts), np.int64), docs)
    assert time.process_time() - began < 4
    assert list(zip(*(c.tolist() for c in found))) == [(i, k, bool(docs[i] > earliest[w])) for i, k, w in starts]


def test_simhash_groups(docs, nothing, monkeypatch):
    codes = {i: simhash.fingerprint(t, 3, 42) for i, t in TEXTS.items()}
    near = lambda a, b: ((codes[a] ^ codes[b]) & (2**64 - 1)).bit_count() <= 3
    group = {i: i for i in codes}
    for _ in codes:
        group = {i: min(group[j] for j in codes if near(i, j)) for i in codes}
    monkeypatch.setattr(simhash, "SHARD", 2)  # several shards
    rows = simhash.simhash_groups(docs).collect()
    assert {r.doc_id: (r.code, r.component_id) for r in rows} == {i: (codes[i], group[i]) for i in codes}
    assert codes[2] == codes[3] == codes[6] == 0 and group[4] == 1
    kept = simhash.keep_one_of_each_group(docs)
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and kept.columns == docs.columns
    assert simhash.simhash_groups(nothing).count() == 0


def test_repeated_lines(docs, nothing):
    rows = {r.doc_id: r.lines for r in line_dedup.repeated_lines(docs).collect()}
    # 4 copies 1, 5 has upper-case words (other words), all lines of 8 repeat one of 7.
    assert rows == {4: [0], 8: [0, 1, 2]}
    cleaned = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert cleaned[8] == "" and cleaned[4] == "" and cleaned[2] is None and cleaned[7] == TEXTS[7]
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_short_lines_go_for_exact_repeats(spark):
    texts = [(1, "Menu\n\nLog in\nMenu"), (2, "Menu\n\nLog  in\nLog out"), (3, "Menu\nLog in")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: r.lines for r in line_dedup.repeated_lines(docs).collect()} == {1: [3], 2: [0, 2], 3: [0, 1]}


@pytest.mark.parametrize("a, b, near", [("a b c", "a x c", True), ("a b c", "a c", True), ("a b", "b a", False), ("a", "a", True)])
def test_one_edit(a, b, near):
    assert line_dedup.within_edits(a.split(), b.split(), 1) == near == line_dedup.within_edits(b.split(), a.split(), 1)


def test_edits_equal_a_full_table():
    draw = random.Random(5)
    for _ in range(2000):
        a, b = ([draw.choice("xyz") for _ in range(draw.randrange(9))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert [line_dedup.within_edits(a, b, k) for k in range(5)] == [row[-1] <= k for k in range(5)]


def test_near_lines_of_all_lengths_equal_brute_force(spark):
    draw, lines = random.Random(11), []
    for number in range(120):
        words = sentence(1000 + number, draw.choice([1, 2, 4, 5, 6, 7, 8, 12, 20, 38, 39, 40, 41, 59, 60, 85])).split()
        lines.append(words)
        for _ in range(3):  # copies with some words changed, left out or put in
            copy = list(words)
            for _ in range(draw.randrange(len(words) // 20 + 3)):
                at = draw.randrange(len(copy) + 1)
                copy[at : at + draw.randrange(2)] = draw.choice([[], ["other"], [draw.choice(WORDS)]])
            lines.append(copy)
    draw.shuffle(lines)

    def repeats(a, b):
        return a == b or line_dedup.within_edits(a, b, line_dedup.most_edits(min(len(a), len(b))))

    gone = {(i // 4, i % 4) for i, a in enumerate(lines) if a and any(repeats(a, b) for b in lines[:i] if b)}
    texts = [(i // 4, "\n".join("  ".join(x) for x in lines[i : i + 4])) for i in range(0, len(lines), 4)]
    found = line_dedup.repeated_lines(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()
    assert {(r.doc_id, n) for r in found for n in r.lines} == gone
    assert len({len(lines[4 * d + n]) for d, n in gone}) > 15


def test_lines_are_read_as_plain_splitting_would():
    draw, keys = random.Random(1), {}
    parts = ["a", "bb", "é", "漢", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "c d e f g", " x y z "]
    for _ in range(200):
        texts = [None, *("".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(4)), ""]
        table = line_dedup._LineTable(pa.array(texts, pa.string()))
        wanted = [(i, n, w) for i, t in enumerate(texts) for n, w in enumerate(line_dedup._lines(t)) if w]
        assert [(i, n, len(w)) for i, n, w in wanted] == list(zip(table.row.tolist(), table.line.tolist(), table.size.tolist()))
        assert all(keys.setdefault(tuple(w), key) == key for (_, _, w), key in zip(wanted, table.key.tolist()))
    assert len(set(keys.values())) == len(keys)


def test_long_lines_may_differ_by_more_words(spark):
    def edited(line, *places):
        return " ".join("changed" if k in places else w for k, w in enumerate(line.split()))

    long, middle, edge = sentence(60, 100), sentence(61, 40), sentence(62, 39)
    texts = [long, edited(long, 30, 70), edited(long, 5, 25, 45, 65, 85), edited(long, *range(0, 96, 16)), middle]
    texts += [edited(middle, 13, 26), edited(middle, 10, 20, 30), edge, edge + " more", edited(edge, 9, 19)]
    # The last one is near the fourth only, not near the earliest line with the same runs.
    texts += [edited(long, *range(0, 96, 16), 99)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {1, 2, 5, 8, 10}


def test_leaks_are_found_when_edited(spark, nothing):
    item = sentence(50, 25)
    words = item.split()
    words[6], words[15] = "other", "more words"
    texts = [(1, sentence(51, 80)), (2, sentence(52, 20) + " " + item.upper() + "!"), (3, " ".join(words)), (4, None), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "two words")], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(rows) == {(2, 9), (3, 9)} and rows[2, 9] == 1 and 0.5 < rows[3, 9] < 1
    assert {r.doc_id for r in decontamination.reject_leaks(docs, benchmark).collect()} == {1, 4, 5}
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_when_most_runs_are_gone(spark):
    item = sentence(50, 25).split()
    edited = ["changed" if k % 6 == 5 else w for k, w in enumerate(item)]
    texts = [(1, " ".join(edited)), (2, " ".join(item)), (3, " ".join(item[:14])), (4, " ".join(item[:9]))]
    # The edited copy's runs are frequent elsewhere too.
    texts += [(k, " ".join(item[:5])) for k in range(5, 9)]
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {1, 2, 3} and rows[1].score == pytest.approx(0.76) and rows[1].first_word == 0


def test_license_places_and_notices(spark):
    notice = licenses.NOTICES[0].text
    texts = [(1, "Under the MIT License, or under the mit license."), (2, "CC-BY-NC; Apache License, Version 2.0"), (3, notice), (4, None), (5, "the license")]
    rows = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1].phrase_places == [0, 5] and rows[1].labels == ["mit"]
    assert rows[2].phrase_places == [0, 3] and rows[2].phrase_labels == ["apache-2", "cc-by-nc"]
    assert rows[3].labels == ["mit"] and rows[3].phrase_labels == [] and rows[3].score == 1
    assert (rows[4].n_words, rows[4].score, rows[5].labels) == (0, 0, [])


def test_fingerprints_follow_weighted_overlap(spark):
    a, b = "x x x x y z z w", "x x y y z z w v"  # shared weights 6 of 10
    rows = spark.createDataFrame([(1, a), (2, b), (3, a), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.signature for r in weighted_sampling.signatures(rows, ["doc_id"], 90).collect()}
    assert found[1] == found[3] and 4 not in found
    assert abs(np.mean(np.array(found[1]) == np.array(found[2])) - 0.6) < 0.2
    edited = {r.doc_id: r for r in weighted_sampling.edited_likeness(rows, ranges=2).collect()}
    assert [edited[i].n_chars for i in (1, 2, 3, 4)] == [15, 15, 15, 0] and edited[4].near_next == 0


def test_toxicity_on_held_out_documents(spark, nothing):
    rows = [(i, sentence(i, 40) + (" awfulword" if i % 5 == 0 else ""), int(i % 10 == 0), int(i % 5 == 0)) for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, severe int, toxic int")
    chain = toxicity.fit_toxicity(frame.where("doc_id < 700"), ["severe", "toxic"])
    scored = toxicity.score_toxicity(frame.where("doc_id >= 700"), chain).collect()
    right = [(r.scores[1] >= 0.5) == (r.doc_id % 5 == 0) for r in scored]
    assert len(right) == 300 and np.mean(right) > 0.97
    assert toxicity.score_toxicity(nothing, chain).count() == 0
    kept = toxicity.reject_toxic(spark.createDataFrame([(1, None), (2, "awfulword")], "doc_id long, text string"), chain)
    assert [r.doc_id for r in kept.collect()] == [1]


def test_checksums_of_pieces(docs):
    row = packing.pack_documents(docs.where("doc_id = 3"), vocabulary("byte_bpe_50k.json"), 1).first()
    assert zlib.crc32(row.ids) == zlib.crc32(np.array([1], "<u4").tobytes())
