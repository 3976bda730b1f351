"""Phrases, vector codes and tokens, against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.llm import byte_pairs, phrases, vector_codes

RANDOM = random.Random(11)


def plain_phrases(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, group in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group] += len(words)
            for size in range(1, longest + 1):
                counts[group].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for group, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 50 * a for b in longer):
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((group, rank, phrase.decode(), -a, l, r, totals[group], -score))
    return sorted(found)


def prose(words: int) -> str:
    names = ["ab", "Ab", "cd", "é", "the", "of", "😀x", "w-1", "zz", "k", "m", "n"]
    parts = RANDOM.choices(names + ["q%d" % i for i in range(60)], weights=[6] * 12 + [1] * 60, k=words)
    return "".join(word + RANDOM.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for word in parts)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest):
    # Short chunks and small blocks, so that texts are cut often.
    monkeypatch.setattr(phrases, "CHUNK", 5)
    monkeypatch.setattr(phrases, "BLOCK", 3000)
    shared = prose(300)
    rows = [(prose(RANDOM.randint(0, 200)), RANDOM.choice("ab")) for _ in range(60)]
    rows += [(shared + prose(20), "a")] * 15 + [(None, "a"), ("", "b"), (" \n", "b"), ("x", "c"), ("same " * 500, "b"), (shared, None)]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, group string, chunk int, phrase int").repartition(3)
    for least, top in ((10, 2000), (3, 7)):
        found = phrases.collocations(table, F.col("group"), longest=longest, least=least, top=top)
        assert found.columns == ["group", "rank", "phrase", "a", "l", "r", "n", "score"]
        expected = plain_phrases([row for row in rows if row[1]], longest, least, top)
        assert sorted(tuple(r) for r in found.collect()) == expected
    assert phrases.collocations(table.limit(0), F.col("group")).count() == 0


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    vectors = {i: [int(x * 256 // 1) for x in v] for i, _, v in rows}
    size = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = defaultdict(list)
            for own in cut.values():
                held[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(c) // len(held[at]) for c in zip(*held[at])] if at in held else entry for at, entry in enumerate(book)]
    found = {i: [nearest(part, book) for part, book in zip(own, books)] for i, own in cut.items()}
    return found, books


@pytest.mark.parametrize("rows, subtree", [(700, 1024), (700, 8), (20, 1024)])
def test_vector_codes_equal_a_plain_version(spark, monkeypatch, rows, subtree):
    monkeypatch.setattr(vector_codes, "SUBTREE", subtree)
    values = [RANDOM.uniform(-1, 1) for _ in range(9)]
    good = [(i, RANDOM.choice([1, 2, None]), [RANDOM.choice(values) for _ in range(12)]) for i in range(rows)]
    good += [(rows + i, 3, good[0][2]) for i in range(50)]
    odd = [(-1, 1, None), (-2, 1, [None] * 12), (-3, 1, [float("nan")] * 12), (-4, 1, [float("inf")] * 12), (9999, 1, [1.0]), (9998, 1, [])]
    table = spark.createDataFrame(good + odd, "vec_id long, label int, vector array<double>").repartition(3)
    books = vector_codes.fit_codebooks(table, parts=4, entries=32)
    found = vector_codes.with_label_errors(vector_codes.encode_vectors(table, books)).collect()
    expected, plain_books = plain_codes(good, 4, 32, 2)
    assert [book.tolist() for book in books] == plain_books
    assert {r.vec_id: (list(r.code), r.error) for r in found} == {
        i: ([at for _, at in own], sum(error for error, _ in own)) for i, own in expected.items()
    }
    errors = Counter()
    for r in found:
        errors[r.label] += r.error
    assert all(r.label_error == errors[r.label] for r in found) and len(found) == len(good)


def test_vector_codes_of_rare_labels_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "FREQUENT", 3)
    rows = [(i, [None, 1, 1, 1, 2][i % 5] if i < 50 else i, [i / 60, 0.5]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    books = vector_codes.fit_codebooks(table, parts=2, entries=4)
    found = vector_codes.with_label_errors(vector_codes.encode_vectors(table, books)).collect()
    errors = Counter()
    for r in found:
        errors[r.label] += r.error
    assert len(found) == 60 and all(r.label_error == errors[r.label] for r in found)
    empty = table.limit(0)
    assert vector_codes.fit_codebooks(empty) == []
    assert vector_codes.with_label_errors(vector_codes.encode_vectors(empty, [])).count() == 0


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoding(ranks):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("own", pat_str=byte_pairs.WORDS, mergeable_ranks=table, special_tokens={})


def test_tokens_are_those_of_the_library_and_decode_to_the_text(spark, ranks, encoding):
    letters = "aaabcdeé ß日本語کتاب😀  　\x85\x1c\n\r\t'’sS12٣!?-_<|endoftext|>"
    texts = ["".join(RANDOM.choices(letters, k=RANDOM.randint(0, 300))) for _ in range(300)]
    # Made up: long words of one letter, of random letters and of white space.
    texts += ["a" * 5000, "ab" * 3000, "".join(RANDOM.choices("acgt", k=6000)), " " * 3000, "", None, "don't I'LL we've <|endoftext|>"]
    table = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, tokens int")
    encoded = table.select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("tokens"))
    rows = encoded.select("*", byte_pairs.decode(F.col("tokens"), ranks).alias("decoded")).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == encoding.encode_ordinary(text), text[:80]
        assert r.decoded == text.encode()
    assert table.limit(0).select(byte_pairs.encode(F.col("text"), ranks)).count() == 0


def test_ascii_texts_split_like_others(ranks, encoding):
    letters = [chr(code) for code in range(128)] + list("   \n\nstmdrevl")
    texts = ["".join(RANDOM.choices(letters, k=40)) for _ in range(5000)]
    found = byte_pairs.Vocabulary(ranks).encode(texts)
    assert [np.frombuffer(part, "<u4").tolist() for part in found] == [encoding.encode_ordinary(text) for text in texts]


def test_texts_are_encoded_once_to_get_both_tokens_and_text(spark, ranks, encoding):
    texts = ["some text, süß", "", None]
    both = byte_pairs.encode_and_decode(F.col("text"), ranks).alias("both")
    table = spark.createDataFrame([(text,) for text in texts], "text string").select("text", both).select("text", "both.*")
    digests = table.select("text", "tokens", "decoded", F.sha2("tokens", 256), F.sha2("decoded", 256))
    steps = [line for line in digests._jdf.queryExecution().executedPlan().toString().splitlines() if "ArrowEvalPython" in line]
    assert len(steps) == 1 and steps[0].count("both(") == 1
    for r in digests.collect():
        assert np.frombuffer(r.tokens, "<u4").tolist() == encoding.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()


def test_texts_split_in_one_go_or_in_parts_are_equal(ranks, monkeypatch):
    own = byte_pairs.Vocabulary(ranks)
    texts = [prose(500), "", prose(3)]
    whole = own.encode(texts)
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 10)
    monkeypatch.setattr(byte_pairs, "TOGETHER", 7)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20)
    assert own.encode(texts) == whole and [own.decode(part) for part in whole] == [text.encode() for text in texts]


def test_a_new_union_of_lower_rank_merges_first():
    # Made-up ranks: once "ab" is merged, "abc" outranks the second "ab".
    ranks = {bytes([c]): 100 + c for c in b"abcx"} | {b"ab": 9, b"abc": 5, b"xab": 7, b"ca": 6}
    words = [b"abcab", b"xabab", b"cabc", b"c"]

    def plain(word: bytes) -> list[int]:
        parts = [word[i : i + 1] for i in range(len(word))]
        while True:
            found = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)
            if found is None:
                return [ranks[part] for part in parts]
            i = found[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    assert list(byte_pairs.merged(words, ranks)) == [plain(word) for word in words]


def test_words_merge_side_by_side_as_they_do_together():
    # Made-up ranks in random order, so that unions often outrank their parts; "d" is only part of tokens.
    letters = [b"a", b"b", b"c", b"\0"]
    for _ in range(20):
        tokens = {b"".join(RANDOM.choices(letters, k=RANDOM.randint(2, 5))) for _ in range(40)} | {b"da", b"dab", *letters}
        ranks = dict(zip(sorted(tokens), RANDOM.sample(range(1000), len(tokens))))
        words = [b"".join(RANDOM.choices([*letters, b"da"], k=RANDOM.randint(1, 30))) for _ in range(100)]
        unions = byte_pairs.Unions(ranks)
        for word in words:
            try:
                expected = [np.array(part, "<u4").tobytes() for part in byte_pairs.merged([word], ranks)]
            except KeyError:  # a "d" is left over
                with pytest.raises(KeyError):
                    unions.merged([word])
                words = [other for other in words if other != word]
            else:
                assert unions.merged([word]) == expected
        assert unions.merged(words) == [np.array(part, "<u4").tobytes() for part in byte_pairs.merged(words, ranks)]


def test_only_long_words_merge_one_union_at_a_time(ranks, encoding, monkeypatch):
    one_by_one, merged = [], byte_pairs.merged
    monkeypatch.setattr(byte_pairs, "merged", lambda words, ranks: one_by_one.extend(words) or merged(words, ranks))
    # Made-up words of many lengths.
    long = ["".join(RANDOM.choices("abcdefghij", k=size)) for size in (129, 1000)]
    words = ["".join(RANDOM.choices("aeinorstéж語", k=RANDOM.randint(1, 40))) for _ in range(10_000)]
    texts = [" ".join(words), "\n".join(["x" * 128, *long])]
    found = byte_pairs.Vocabulary(ranks).encode(texts)
    assert [np.frombuffer(part, "<u4").tolist() for part in found] == [encoding.encode_ordinary(text) for text in texts]
    assert sorted(one_by_one) == sorted(word.encode() for word in long)


def test_the_lowest_rank_comes_first_with_its_positions_in_order():
    queue, expected = byte_pairs.RankQueue(), defaultdict(list)
    for _ in range(300):
        rank, position = RANDOM.choice([3, 255, 256, 70_000, 70_001]), RANDOM.randrange(1000)
        if rank in queue.buckets:
            queue.buckets[rank].append(position)
        else:
            queue.open(rank, [position])
        expected[rank].append(position)
    assert [queue.pop() for _ in expected] == [(rank, sorted(expected[rank])) for rank in sorted(expected)]
    assert queue.pop() is None


def test_rare_phrases_are_told_by_their_hashes(spark):
    # Made up: one frequent pair among many words that occur once.
    rows = [(f"red fish{i} green frog", "a") for i in range(12)] + [(f"w{i} x{i} y{i}", "a") for i in range(300)]
    table = spark.createDataFrame(rows, "text string, group string").repartition(3)
    chunks = phrases.chunk_dictionary(table, F.col("group"), 3).cache()
    words = phrases.frequent_phrases(chunks, 1, 3, 10, None)
    pairs = phrases.frequent_phrases(chunks, 2, 3, 10, words)
    assert (np.unpackbits(words).sum(), np.unpackbits(pairs).sum()) == (3, 1)
