"""Jobs over whole tables give what plain Python computes from the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kestrel.llm import jobs
from kestrel.sources.tables import load_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def by_id(frame, key: str) -> dict:
    found = [r.asDict() for r in frame.collect()]
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def groups_of(ids, links) -> dict:
    """The least id that links lead to, for each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_pieces_of_all_documents(spark, small_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(jobs.encode_pieces(spark, small_dir), "doc_id")
    docs = table(small_dir, "documents")
    assert len(found) == len(docs)
    for doc in docs:
        ids = model.encode(doc["text"] or "")
        assert found[doc["doc_id"]] == {"doc_id": doc["doc_id"], "n_tokens": len(ids), "ids_sha256": digest(",".join(map(str, ids))),
                                        "decoded_sha256": digest(model.decode(ids))}


def test_token_files_of_all_documents(spark, small_dir):
    words = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(jobs.write_token_files(spark, small_dir), "doc_id"), 0
    for doc in sorted(table(small_dir, "documents"), key=lambda d: d["doc_id"]):
        ids = words.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        assert found[doc["doc_id"]] == {"doc_id": doc["doc_id"], "start": start, "n_tokens": len(ids),
                                        "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes())}
        start += len(ids)


def test_archived_pages(spark, small_dir):
    found, copies = by_id(jobs.archive_pages(spark, small_dir), "page_id"), defaultdict(list)
    pages = {p["page_id"]: (p["html"] or "").encode() for p in table(small_dir, "pages")}
    for page, payload in pages.items():
        copies[payload].append(page)
    for page, payload in pages.items():
        first = max(copies[payload])
        again = len(payload) >= 1000 and page != first
        assert found[page] == {"page_id": page, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
                               "record_type": "revisit" if again else "response", "refers_to": first if again else None}


def test_formatted_conversations(spark, small_dir):
    found, turns = by_id(jobs.format_chats(load_table(spark, small_dir, "conversations")), "conv_id"), defaultdict(list)
    for row in sorted(table(small_dir, "conversations"), key=lambda r: r["turn"]):
        turns[row["conv_id"]].append((row["role"], row["text"] or ""))
    assert found.keys() == turns.keys()
    for conv, said in turns.items():
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), digest(learned))
        assert row["formatted_chars"] >= sum(len(text) for _, text in said)


def test_mixed_documents(spark, small_dir):
    found, sizes = by_id(jobs.mix_documents(spark, small_dir), "doc_id"), defaultdict(int)
    docs = table(small_dir, "documents")
    for doc in docs:
        sizes[doc["source"]] += len(WORD.findall(doc["text"] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, target = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, {}
    while len(target) < len(order):  # those above their limit are held there, the others share the rest
        level = (1.5 * sum(sizes.values()) - sum(target.values())) / sum(w for s, w in weights.items() if s not in target)
        over = {s: 2.0 * sizes[s] for s in order if s not in target and weights[s] * level > 2 * sizes[s]}
        target |= over or {s: weights[s] * level for s in order if s not in target}
    taken, longest = defaultdict(int), defaultdict(int)
    for doc in docs:
        row, source = found[doc["doc_id"]], doc["source"]
        assert row["size"] == len(WORD.findall(doc["text"] or "")) and row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(target[source]) and 0 <= row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
        longest[source] = max(longest[source], row["size"])
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in order)


def test_groups_of_documents(spark, small_dir):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = {d["doc_id"]: shingles(d["text"]) for d in table(small_dir, "documents")}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = groups_of(sets, links)
    found = by_id(jobs.near_duplicate_documents(spark, small_dir), "doc_id")
    assert links and found == {i: {"doc_id": i, "n_shingles": len(s), "component_id": groups[i]} for i, s in sets.items()}


def test_nearest_and_near_duplicate_vectors(spark, small_dir, tmp_path):
    given = pq.read_table(os.path.join(small_dir, "embeddings.parquet"))
    # Near copies are made up for the test: the first vectors once more, slightly turned.
    rows = given.to_pylist()
    size, noise = len(rows), np.random.default_rng(1)
    rows += [r | {"vec_id": 1_000_000 + k, "embedding": (np.array(r["embedding"]) * noise.uniform(0.8, 1.2, len(r["embedding"]))).tolist()}
             for k, r in enumerate(rows[:40]) if r["embedding"]]
    pq.write_table(pa.Table.from_pylist(rows, given.schema), f"{tmp_path}/embeddings.parquet")
    rows = [r for r in rows if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    ids, whole = np.array([r["vec_id"] for r in rows]), np.floor(256 * np.array([r["embedding"] for r in rows], float)).astype(int)
    expected = set()
    for query, vector in zip(ids, whole):
        if query % 50 == 0:
            best = sorted((-score, i) for score, i in zip((whole @ vector).tolist(), ids.tolist()) if i != query)[:5]
            expected |= {(int(query), rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, str(tmp_path)).collect()} == expected

    unit = np.array([r["embedding"] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = [r["label"] for r in rows]
    links = [(int(ids[a]), int(ids[b])) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.93, 1))
             if labels[a] is not None and labels[a] == labels[b]]
    found, groups = by_id(jobs.near_duplicate_vectors(spark, str(tmp_path)), "vec_id"), groups_of(ids.tolist(), links)
    assert len(links) >= 30 and len(found) >= size
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * 2 * len(links)
    assert all(groups[r["component_id"]] == groups[i] and r["kept"] == (r["component_id"] == i) for i, r in found.items() if i in groups)


@pytest.mark.parametrize("job,label,divisor,remainder,threshold", [
    (jobs.score_toxicity, "toxic", 4, 2, 0.3), (jobs.score_quality, "quality", 3, 1, 0.5)])
def test_scores_of_documents_left_out(spark, medium_dir, job, label, divisor, remainder, threshold):
    found = by_id(job(spark, medium_dir), "doc_id")
    assert len(found) == len(table(medium_dir, "documents"))
    for i, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % divisor == remainder)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
    marked = [(row[label], found[row["doc_id"]]) for row in table(medium_dir, "labels")
              if row[label] is not None and row["doc_id"] in found and found[row["doc_id"]]["held_out"]]
    assert len(marked) > 20 and np.mean([mark == row["predicted"] for mark, row in marked]) >= 0.85
