"""Operators with an exact answer, against plain versions over small rows."""

import hashlib
import re
import zlib

import numpy as np

from tillcraft.llm import contamination, packing, repeated_text, secret_scan, similarity, token_files, tokens
from tillcraft.llm.components import connected_components


def plain_components(texts):
    sets = {i: set(similarity.shingle_set(t).tolist()) for i, t in texts}
    found = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    found[i] = found[j] = min(found[i], found[j])
    return {i: (len(sets[i]), found[i]) for i in sets}


def test_jaccard_join_matches_all_pairs(make_docs, odd_texts):
    draw = np.random.default_rng(1)
    base = [f"w{x}" for x in draw.integers(0, 500, 120)]
    copies = []
    for i in range(40):
        words = list(base)
        for at in draw.integers(0, 120, i % 9):
            words[at] = f"new{i}"
        copies.append((100 + i, " ".join(words)))
    texts = odd_texts + copies
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.join_similar(make_docs(texts), block=7).collect()}
    assert got == plain_components(texts)


def test_jaccard_join_links_longer_texts_across_blocks(make_docs):
    # The longer texts are linked with the second text alone, which lies near the first.
    words = [f"w{i}" for i in range(84)]
    texts = [(1, " ".join(words[10:])), (2, " ".join(words))]
    texts += [(10 + i, " ".join(words + [f"own{i}x{k}" for k in range(25)])) for i in range(12)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.join_similar(make_docs(texts), block=3).collect()}
    assert got == plain_components(texts)
    assert {component for _, component in got.values()} == {1}


def test_regions_hold_every_link_and_part_texts_that_share_little():
    import pyarrow as pa
    draw = np.random.default_rng(5)
    new = lambda n: draw.integers(0, 1 << 63, n).astype(np.uint64)
    common, sets = new(3), []
    for _ in range(30):  # three shared shingles in each, and two edited copies
        base = np.concatenate([common, new(int(draw.integers(40, 90)))])
        sets += [np.unique(s) for s in (base, np.append(base[:-6], new(5)), np.append(base[:-3], new(9)))]
    sets.sort(key=len)
    rows = {"group": [1] * 90, "doc_id": range(90), "n_shingles": [len(s) for s in sets],
            "bits": [similarity.parity_bits(s) for s in sets]}
    table = pa.table({k: list(v) for k, v in rows.items()})
    found, links = list(range(90)), 0
    for batch in similarity.near_pivots(75)(iter(table.to_batches(max_chunksize=7))):
        links += batch.num_rows
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            found = [found[b] if f == found[a] else f for f in found]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert found[i] == found[j] or 4 * len(np.intersect1d(a, b)) < 3 * len(np.union1d(a, b))
    assert len(set(found)) >= 28 and links == 90 - len(set(found))


def test_jaccard_join_of_no_rows(make_docs):
    assert similarity.join_similar(make_docs([(1, "a")]).where("false")).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 80: 80, 90: 80}


def plain_removal(texts, length=100):
    seen, out = set(), {}
    for i, text in sorted(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - length + 1):
            if raw[s:s + length] in seen:
                gone[s:s + length] = b"\1" * length
            seen.add(raw[s:s + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = len(raw), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest()
    return out


def test_removal_matches_every_window(make_docs, odd_texts, monkeypatch):
    got = repeated_text.remove_repeats(make_docs(odd_texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_removal(odd_texts)


def test_repeats_are_found_across_lots():
    # Made-up runs of one name; the third repeats windows of the first.
    import pyarrow as pa
    raw = np.random.default_rng(2).integers(0, 256, 400, dtype=np.uint8).tobytes()
    rows = {"doc_id": [1, 2, 3], "name": [5, 5, 5], "place": [10 * 256 + 21, 21, 21], "bytes": [raw[:120], raw[200:320], raw[:120]]}
    found = [r for b in repeated_text.repeated_windows(100, most=1)(iter([pa.RecordBatch.from_pydict(rows)])) for r in b.to_pylist()]
    assert found == [{"doc_id": 3, "start": 0, "end": 120}]


def test_packing_holds_every_token_once(make_docs, odd_texts):
    folder = tokens.tokenizer_dir()
    rows = packing.pack_documents(make_docs(odd_texts), folder).collect()
    encode = tokens.load_encoder(folder)
    for i, text in odd_texts:
        ids = np.append(encode(text or ""), 0).astype("<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces])[:-1])
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces)
    for s in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [o for o, _ in inside] == list(np.cumsum([0] + [n for _, n in inside])[:-1])
        assert sum(n for _, n in inside) <= 1024


def test_packer_keeps_all_limits_without_cutting():
    packer = packing.SequencePacker(100, 3, 40, cut=False, waiting=8)
    draw = np.random.default_rng(4)
    for i in range(60):
        n = int(draw.integers(1, 60))
        packer.add(i, np.arange(n, dtype="<u4"), np.arange(n) >= n // 2)
    packer.finish()
    placed = packer.take()
    assert sorted(p[0] for p in placed) == list(range(60))
    for s in {p[6] for p in placed}:
        own = [p for p in placed if p[6] == s]
        assert sum(p[2] for p in own) <= 100 and len(own) <= 3 and sum(p[5] for p in own) <= 40


def test_packing_of_turns_keeps_the_limit_on_loss(spark):
    # Made-up chats: only the answers bear loss.
    turns = lambda i: [{"text": f"ask {i} " * (i % 7), "loss": False}, {"text": "reply now " * (i % 5), "loss": True}]
    rows = [(i, turns(i)) for i in range(60)] + [(60, None), (61, []), (62, [{"text": None, "loss": True}])]
    chats = spark.createDataFrame(rows, "doc_id long, turns array<struct<text: string, loss: boolean>>").coalesce(2)
    folder = tokens.tokenizer_dir()
    encode = tokens.load_encoder(folder)
    for cut in (True, False):
        placed = packing.pack_documents(chats, folder, 64, 5, 16, turns="turns", cut=cut).collect()
        for i, said in rows:
            parts = [(len(encode(t["text"] or "")), t["loss"]) for t in said or []]
            own = [p for p in placed if p.doc_id == i]
            assert sum(p.length for p in own) == sum(n for n, _ in parts) + 1 and (cut or len(own) == 1)
            loss = sum(n for n, bears in parts if bears)
            assert sum(p.loss_tokens for p in own) == loss + (loss > 0)
        for s in {p.sequence_id for p in placed}:
            own = [p for p in placed if p.sequence_id == s]
            assert sum(p.length for p in own) <= 64 and len(own) <= 5 and sum(p.loss_tokens for p in own) <= 16


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    import os

    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(tokens.tokenizer_dir(), "byte_bpe_50k.json"))
    encode = tokens.load_encoder(tokens.tokenizer_dir())
    for text in ("It's  a\ttest.\n\n ", "日本語 ½ ² ١٢ à ǅ", "x y z \x85 \x1c", "<|endoftext|> 'll 🎈🎈", ""):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_containment_finds_items_in_long_texts(spark, make_docs, odd_texts):
    item = " ".join(f"term{i}" for i in range(30))
    # Made-up items: one planted whole, one for three quarters, one with half, odd ones.
    items = spark.createDataFrame([(1, item), (2, item + " " + " ".join(f"more{i}" for i in range(8))),
                                   (3, item + " " + " ".join(f"else{i}" for i in range(30))), (4, None), (5, "")],
                                  "item_id long, text string")
    docs = make_docs(odd_texts + [(50, odd_texts[6][1] + " " + item.upper() + "! " + odd_texts[6][1])])
    got = {(r.doc_id, r.item_id) for r in contamination.find_contained(docs, items).collect()}
    assert got == {(50, 1), (50, 2)}


def plain_shingles(text, size):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_containment_matches_all_pairs(spark, make_docs):
    # Made-up texts of few words, so that items of all sizes occur in part.
    draw = np.random.default_rng(8)
    text = lambda n: " ".join(f"w{x}" for x in draw.integers(0, 6, n))
    base = text(400).split()
    docs = [(i, " ".join(base[5 * i:5 * i + int(draw.integers(0, 60))])) for i in range(40)] + [(50, None), (51, "")]
    items = [(i, " ".join(base[9 * i:9 * i + 1 + i % 14]) + (" new" if i % 3 == 0 else "")) for i in range(30)] + [(90, None), (91, "")]
    found = contamination.find_contained(make_docs(docs), spark.createDataFrame(items, "item_id long, text string"))
    wanted = set()
    for j, item in items:
        size = min(5, len((item or "").split()))
        own = plain_shingles(item, size) if size else set()
        for i, doc in docs:
            shared = len(own & plain_shingles(doc, size)) if own else 0
            if shared and shared >= 0.75 * len(own):
                wanted.add((i, j, len(own), shared))
    assert {(r.doc_id, r.item_id, r.n_shingles, r.n_shared) for r in found.collect()} == wanted
    assert any(n == 1 for _, _, n, _ in wanted) and any(n > 5 for _, _, n, _ in wanted)


def test_base_spans_equal_those_of_plain_patterns(make_docs):
    # Made-up credentials, also side by side, too short, and after wide characters.
    texts = [(1, 'é🎈 Password = "abcdefghijkl" api_key:short1 API-KEY=no token=\'A1b2C3d4E5f6G7h8\''),
             (2, "AKIA" + "A" * 14 + " AKIA123 xAKIA" + "Z9" * 10 + " deadbeefdeadbeef0 deadbeef"),
             (3, "secret: token=0123456789abcdef0123 passwd=" + "a" * 40), (4, None), (5, "")]
    patterns = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    wanted = {(i, kind, m.start(), m.end()) for i, text in texts for kind, pattern in patterns.items()
              for m in re.finditer(pattern, text or "") if least[kind](m)}
    found = secret_scan.find_candidates(secret_scan.with_places(make_docs(texts))).where("kind != 'opaque'").collect()
    assert {(r.doc_id, r.kind, r.start, r.end) for r in found} == wanted and len(found) == len(wanted) >= 7


def test_secrets_are_told_apart_by_owner(make_docs, odd_texts):
    # Made-up credentials.
    own, common = "Zx81kQ0p77LmNv24TtRs", "aaaabbbb11112222cccc"
    docs = make_docs(odd_texts + [(20 + i, f'é token = "{common}" end') for i in range(8)] + [(40, f"key {own} and token:short")])
    rows = secret_scan.scan_secrets(secret_scan.with_places(docs)).collect()
    assert {(r.doc_id, r.kind, r.verdict) for r in rows if r.doc_id == 40} == {(40, "opaque", "live")}
    assert {r.verdict for r in rows if 20 <= r.doc_id < 40} == {"example"}
    clean = {r.doc_id: r for r in secret_scan.redact_live_secrets(docs).collect()}
    assert clean[40].text == "key [secret] and token:short" and clean[40].n_chars == len(clean[40].text)
    assert clean[20].text.startswith("é token") and len(clean) == docs.count()


def test_token_counts_across_blocks(spark, tmp_path):
    ids = np.array([5, 6, 9, 9, 7, 8, 5, 6, 7, 9, 3], dtype="<u2")
    (tmp_path / "one.bin").write_bytes(ids.tobytes())
    for block in (1, 2, 3, 50):
        rows = token_files.count_document_tokens(spark, str(tmp_path), 9, block_tokens=block).collect()
        assert sorted((r.start, r.n_tokens) for r in rows) == [(0, 2), (3, 0), (4, 5), (10, 1)]


def test_token_counts_where_only_spark_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "can_read_ranges", lambda path: False)
    test_token_counts_across_blocks(spark, tmp_path)


def test_token_counts_in_a_file_over_two_gigabytes(spark, tmp_path):
    # A made-up file of zeros that takes no room on disk, with three separators.
    ends, total = [5, 1 << 20, (1 << 30) + 7], (1 << 30) + 10
    with open(tmp_path / "large.bin", "wb") as file:
        file.truncate(2 * total)
        for at in ends:
            file.seek(2 * at)
            file.write(b"\x09\x00")
    rows = token_files.count_document_tokens(spark, str(tmp_path), 9).collect()
    starts = [0] + [at + 1 for at in ends]
    assert sorted((r.start, r.n_tokens) for r in rows) == [(s, e - s) for s, e in zip(starts, ends + [total])]
