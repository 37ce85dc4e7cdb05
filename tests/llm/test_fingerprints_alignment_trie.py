"""Fingerprints, token alignment and prefix tries against plain Python on small rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import alignment, fingerprints, prefix_trie

DIR = os.environ["TOKENIZER_DIR"]
RANKS, PIECES, BYTES = (os.path.join(DIR, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json"))
#: Made up for the tests: blanks of many kinds, the piece marker, signs of several bytes, special strings, repeats.
ODD = [None, "", " ", "a", "  a  b \n c", "▁x", "same words here", "same words here", "日本 語😀 é́ it's 12,5", "<s> <|endoftext|>",
       "zzzzzzzzzzzzzzzzzzzzz " * 50, "one\n\ntwo \x1c three　four"]


# --- fingerprints

def test_edited_texts_stay_near_and_others_do_not(spark):
    texts = [" ".join(f"w{(k * 37 + j * (k + 3)) % 4000}" for j in range(120)) for k in range(60)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts + ODD)], "doc_id long, text string, fingerprint string")
    known = fingerprints.lexicon(docs, band=(0.0, 0.5))
    edited = docs.withColumn("edited", F.expr("concat(substring(text, 1, length(text) - length(text) div 5), ' new words')")) \
                 .withColumn("other", F.expr("element_at(array('" + "','".join(texts) + "'), int((doc_id + 1) % 60 + 1))"))
    for text, column in (("text", "fingerprint"), ("edited", "near"), ("other", "far")):
        edited = fingerprints.with_fingerprint(edited, known, text, column)
    rows = edited.select("*", *(fingerprints.likeness(F.col("fingerprint"), F.col(c)).alias(f"to_{c}")
                                for c in ("fingerprint", "near", "far"))).orderBy("doc_id").collect()
    assert all(r["to_fingerprint"] == 1 for r in rows)
    plain = rows[:60]
    assert sum(r["to_near"] for r in plain) / 60 > 0.7 > 0.2 > sum(r["to_far"] for r in plain) / 60
    same = [r["fingerprint"] for r in rows if r["text"] == "same words here"]
    assert len(same) == 2 and len(set(same)) == 1


def test_lexicon_counts_documents_not_words(spark):
    docs = spark.createDataFrame([("All, rare! all",), ("all some",), ("ALL some",), (None,)], "text string")
    assert fingerprints.lexicon(docs, band=(0.3, 0.6)).terms.to_pylist() == ["some"]
    assert fingerprints.lexicon(docs, band=(0.0, 1.0)).terms.to_pylist() == ["all", "rare", "some"]
    empty = fingerprints.lexicon(docs.limit(0))
    assert len(empty.terms) == 0 and len(set(empty.fingerprints(pa.array(["a", "b", ""])))) == 3


# --- token alignment

def tokens(text: str):
    """Ids and bytes by the libraries, for whole texts."""
    byte, piece = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte.encode_special_tokens = True
    ranks = {int(k): base64.b64decode(t) for t, k in map(str.split, open(RANKS))}
    a = [(k, ranks[k]) for k in byte.encode(f" {text}", add_special_tokens=False).ids]
    b = [(k, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
         for k, p in ((k, piece.id_to_piece(k)) for k in piece.encode(text))]
    return a, b


def groups_of(text: str | None):
    a, b = tokens(text or "")
    joined = [b"".join(t for _, t in side) for side in (a, b)]
    if not text or set(joined) != {f" {text}".encode()}:
        return []
    found, at = [([], [])], [0, 0]
    while a or b:
        side = 0 if at[0] <= at[1] and a else 1
        k, token = (a, b)[side].pop(0)
        found[-1][side].append(k)
        at[side] += len(token)
        if at[0] == at[1] and (a or b):
            found.append(([], []))
    return found


def test_alignment_equals_whole_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in alignment.align_tokens(docs, RANKS, PIECES).collect()}
    groups = {k: groups_of(text) for k, text in enumerate(ODD)}
    links = {k: [(x, y) for a, b in found for x in a for y in b] for k, found in groups.items()}
    docs_with = Counter(pair for found in links.values() for pair in set(found))
    highest = defaultdict(int)
    for (x, _), n in docs_with.items():
        highest[x] = max(highest[x], n)
    assert rows.keys() == groups.keys()
    for k, found in groups.items():
        assert rows[k]["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert [rows[k][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] == [
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links[k]),
            sum(docs_with[p] == highest[p[0]] for p in links[k]), sum(docs_with[p] for p in links[k])]
    assert alignment.align_tokens(docs.limit(0), RANKS, PIECES).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from(" aB.é\n\x1c\x85　'́<s|1,İß\t"), max_size=25))
def test_words_aligned_alone_equal_whole_texts(text):
    block, _ = alignment.aligner(RANKS, PIECES).block(pa.array([1]), pa.array([text]))
    listed, words = block["groups"].values.to_pylist(), block["words"].values.to_pylist()
    assert ";".join(listed[w] for w in words) == ";".join(
        f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups_of(text))


def test_blanks_at_the_ends_of_texts_stay_apart_from_other_texts():
    texts = ["two ", "=", "three\n", "\nfour", " ", "  five", "\t", "six  ", " ", "=", "two  ", "x"]
    block, _ = alignment.aligner(RANKS, PIECES).block(pa.array(range(len(texts))), pa.array(texts))
    listed, words, ends = (block[c].values.to_pylist() for c in ("groups", "words", "doc_ends"))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ";".join(listed[w] for w in words[start:end]) == ";".join(
            f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups_of(text)), text


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_cuts_are_the_common_ends(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    assert alignment.cuts(a, b) == [(a.index(x) + 1, b.index(x) + 1) for x in a if x in b]


# --- prefix tries

def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    below = lambda node: [other for other in members if other[:len(node)] == node]
    children = Counter(node[:-1] for node in members if node)
    saved = {node: (len(own) - 1) * len(node[-1][1].split()) if node else 0 for node, own in members.items()}
    return sorted((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node],
                   sum(not children[n] for n in below(node)), sum(saved[n] for n in below(node)),
                   hashlib.sha256(",".join(str(c) for c in own if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, own in members.items())


def test_trie_equals_brute_force_however_ranges_are_cut(spark, monkeypatch):
    # Made up for the test: one opening for most, many copies, a turn that continues another conversation's end.
    conversations = {k: [("user", f"hello {k % 3}"), ("assistant", "yes it is"), ("user", f"and {k % 7}")][:k % 4] for k in range(60)}
    conversations |= {k: [("user", "hello 0")] * 3 for k in range(60, 90)}
    rows = [(k, n, role, text, 0) for k, own in conversations.items() for n, (role, text) in enumerate(own)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    empty = spark.createDataFrame([(k,) for k, own in conversations.items() if not own], "conv_id long")
    coded = prefix_trie.coded_turns(turns).unionByName(empty, allowMissingColumns=True)
    for held in (prefix_trie.HELD_TURNS, 5):
        monkeypatch.setattr(prefix_trie, "HELD_TURNS", held)
        assert sorted(map(tuple, prefix_trie.prefix_trie(coded).collect())) == trie(conversations)
    assert prefix_trie.prefix_trie(coded.limit(0)).count() == 0


def test_turns_are_ordered_and_nulls_are_empty(spark):
    turns = spark.createDataFrame([(1, 1, "user", "b"), (1, None, None, None), (1, 0, "user", "a"), (2, 0, "", "")],
                                  "conv_id long, turn int, role string, text string")
    nodes = {(r["depth"], r["conv_id"]): r["n_convs"] for r in prefix_trie.prefix_trie(prefix_trie.coded_turns(turns)).collect()}
    assert nodes == {(0, 1): 2, (1, 1): 2, (2, 1): 1, (3, 1): 1}
