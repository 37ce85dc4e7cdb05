"""Encoding, formatting, shingles and mixing against the libraries or brute force on small rows."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kestrel.llm import chat, files, grammar, mixing, overlap, pieces, shingles, token_files

DIR = os.environ["TOKENIZER_DIR"]
PIECES, WORDS, BYTES = (os.path.join(DIR, f) for f in ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"))
#: Made up for the tests: texts that look like marks, odd blanks, rare signs and long runs.
ODD = [None, "", " ", "  a  b ", "▁x ▁", "\n\n\tq\x00 z", "日本 語😀 é́", "<s> </s> <|endoftext|>", "ß ÀÉ it's 12,5.",
       "word " * 3000, "Same text here", "Same text here", "a...b ,, .c! 'Tis"]


def frame(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *(f"{k} string" for k in more)]))


def test_pieces_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    docs = pieces.encode_texts(frame(spark, ODD, piece_ids=ODD), PIECES)
    rows = docs.withColumn("back", pieces.decoded(docs["piece_ids"], PIECES)).orderBy("doc_id").collect()
    for text, row in zip(ODD, rows, strict=True):
        assert row["piece_ids"] == model.encode(text or "")
        assert row["back"] == model.decode(model.encode(text or ""))


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(" ▁aB.é\n\x1c\x85　'́<s>|1,İß"), max_size=30))
def test_words_encoded_alone_equal_whole_texts(text):
    piece, word = pieces.codec(PIECES), token_files.codec(WORDS)
    assert piece.by_word and word.by_word
    assert piece.encode(pa.array([text])).to_pylist() == [piece.model.encode(text)]
    assert word.encode(pa.array([text])).to_pylist() == [word.tokenizer.encode(text, add_special_tokens=False).ids]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=300), st.data())
def test_pair_grammar_gives_every_range_back(ids, data):
    ids = np.array(ids * 8, np.int64)
    symbols, rules = grammar.compress(ids, end_id=2)
    assert rules.expand(symbols).tolist() == ids.tolist()
    assert rules.symbol_lengths(symbols).sum() == len(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    if start < stop:
        assert grammar.expand_range(rules, symbols, start, stop).tolist() == ids[start:stop].tolist()


def test_long_repeated_passages_become_few_symbols():
    passage = np.random.default_rng(9).permutation(1024) + 3
    ids = np.tile(np.append(passage, 2), 20)
    symbols, rules = grammar.compress(ids, end_id=2)
    assert rules.expand(symbols).tolist() == ids.tolist()
    assert len(symbols) == 40


def test_token_files_hold_all_documents_in_order(spark, monkeypatch):
    docs = frame(spark, ODD).union(spark.createDataFrame([(None, "no id"), (3, "id again")], "doc_id long, text string"))
    written = token_files.write_tokens(docs, WORDS, files.shared_folder(spark, "tokens_test"), end_id=2)
    rows = sorted(token_files.read_tokens(written).withColumn("crc", token_files.crc32("ids")).collect(), key=lambda r: r["start"])
    encode = lambda t: Tokenizer.from_file(WORDS).encode(t or "", add_special_tokens=False).ids + [2]
    wanted = sorted(((r["doc_id"], r["text"]) for r in docs.collect()),
                    key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for (doc_id, text), row in zip(wanted, rows, strict=True):
        assert (row["doc_id"], row["start"], row["ids"]) == (doc_id, start, encode(text))
        assert row["crc"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        start += len(row["ids"])
    empty = token_files.write_tokens(docs.limit(0), WORDS, files.shared_folder(spark, "tokens_test"), end_id=2)
    assert token_files.read_tokens(empty).count() == 0


#: Made up for the tests: chat turns that hold marks, and marks that were escaped before.
TURNS = ["</turn>", "<\\/turn>", "<turn>user<text>", "\\", "", None, "  lead", "é😀 <", "\\/turn>", "plain\n"]


def test_chat_reads_back_turns_and_learned_texts(spark, monkeypatch):
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(TURNS * 2)]
    rows += [(2, 0, None, "x"), (2, 0, "assistant", "tie"), (None, 1, "assistant", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(turns, BYTES).collect()}
    decode = chat.tokenizer(BYTES).decode
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert chat.turns_of(found[conv]["formatted"]) == own
        assert chat.learned_texts(found[conv]["ids"], found[conv]["loss"], decode) == [t for r, t in own if r == "assistant" and t]
    assert chat.format_conversations(turns.limit(0), BYTES).count() == 0


def test_cut_conversations_have_the_same_digests(spark, monkeypatch):
    rows = iter([("c", k, "assistant", "ab") for k in range(5)])
    monkeypatch.setattr(chat, "PART_CHARS", 3)
    parts = list(chat._parts(rows))
    assert [p for _, p, _ in parts] == [0, 1, 2] and sum(len(t) for _, _, t in parts) == 5


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(4)
    vocabulary = [f"w{k}" for k in range(400)]
    bases = [list(random.choice(vocabulary, n)) for n in (8, 20, 40, 60, 60, 90)]
    passage = list(random.choice(vocabulary, 30))
    texts = list(ODD)
    for base in bases:
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            words = list(base)
            for at in random.integers(0, len(words), edits):
                words[at] = str(random.choice(vocabulary))
            texts += [" ".join(words), " ".join(words + passage)]
    docs = frame(spark, texts, n_shingles=texts, component_id=texts)
    sets = [plain_set(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    rows = sorted(overlap.near_duplicates(docs).collect())
    assert [tuple(r) for r in rows] == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    assert len(set(group)) < len(texts) - 10
    assert overlap.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_texts_that_come_in_any_order(spark):
    random = np.random.default_rng(8)
    texts = [" ".join(random.choice([f"w{k}" for k in range(5000)], 40)) for _ in range(60)]

    def mixed_up(batches):
        for batch in batches:
            yield batch.take(pa.array(np.random.default_rng().permutation(batch.num_rows)))

    docs = frame(spark, texts + [f"{t} more" for t in texts]).coalesce(1).mapInArrow(mixed_up, "doc_id long, text string")
    rows = overlap.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(i, i % 60) for i in range(120)]


def test_shingles_of_sliced_arrays():
    texts = pa.array(["x", *ODD])
    assert [len(s) for s in shingles.shingle_sets(texts.slice(1))] == [len(plain_set(t)) for t in ODD]


def test_mix_reaches_its_targets(spark):
    sizes = {"a": 40, "b": 400, "c": 300, "ü": 5, None: 60}
    rows = [(k, f"{k} " + "w " * (k % 7), s, "clash") for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + [(9999, None, "a", None)], "doc_id long, text string, source string, mix string")
    mixed = mixing.mix_sources(mixing.measured(docs))
    found = [(r["source"], r["doc_id"], *r["mix"]) for r in mixed.collect()]
    assert len(found) == len(rows) + 1
    total = sum(r[2] for r in found)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, own = dict(zip(order, (5, 2, 1, 5, 2))), {s: sum(r[2] for r in found if r[0] == s) for s in sizes}
    target, free = {}, set(sizes)
    while True:  # plain water-filling
        level = (1.5 * total - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * own[s]}
        if not full:
            break
        target |= {s: 2.0 * own[s] for s in full}
        free -= full
    target |= {s: weight[s] * level for s in free}
    for s in sizes:
        rows_of = [r for r in found if r[0] == s]
        assert rows_of[0][4] == pytest.approx(target[s])
        assert abs(sum(r[6] for r in rows_of) - target[s]) <= 7
        assert all(r[6] <= 2 * r[2] for r in rows_of)
    assert sorted(found, key=str) == sorted(((r["source"], r["doc_id"], *r["mix"]) for r in
                                             mixing.mix_sources(mixing.measured(docs.repartition(5))).collect()), key=str)
    assert mixing.repeated(mixed).count() == sum(r[5] for r in found)
    assert mixing.mix_sources(mixing.measured(docs.limit(0))).count() == 0
