"""Token alignment, token counts and the conversation trie against plain versions on made-up texts and chat turns."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece

from innkeep.llm import conversation_trie, token_alignment, token_transducer
from innkeep.plans import measured


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _odd_texts(pieces, n, seed):
    rng = random.Random(seed)
    letters = [*range(32, 0x250), *range(0x400, 0x450), *range(0x3040, 0x30FF), *range(0x4E00, 0x4F00), *range(0x1F600, 0x1F640)]
    special = ["<s>", "</s>", "<unk>", "<|endoftext|>", "<0x41>", "'s", "the", " ", "  ", "\x00", "=", "==", "▁"]
    kinds = [
        lambda: "".join(rng.choices("ab et  \n\t.1=-'\x0b\x1c\xa0", k=rng.randrange(60))),
        lambda: "".join(rng.choices(pieces, k=rng.randrange(12))).replace("▁", " "),
        lambda: " " * rng.randrange(70) + rng.choice(["", "x", "\n", "é"]),
        lambda: "".join(chr(rng.choice(letters)) for _ in range(rng.randrange(40))),
        lambda: "".join(rng.choices(special, k=9)),
        lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(9)),
    ]
    return [kinds[i % len(kinds)]() for i in range(n)] + ["", "a" * 3000, "word " * 5000, "字" * 500]


@pytest.fixture(scope="module")
def texts(files):
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    return _odd_texts([model.id_to_piece(i) for i in range(259, model.get_piece_size())], 3000, 1)


def test_transducer_counts_as_the_library_does(files, texts, monkeypatch):
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    expected = [len(ids) for ids in model.encode(texts)]
    counter = token_transducer.TokenTransducer.from_sentencepiece(files[1])
    assert counter.count(texts).tolist() == expected
    monkeypatch.setattr(token_transducer, "MOST_STATES", 500)  # Forgetting what was compiled changes nothing.
    monkeypatch.setattr(token_transducer, "MOST_CHUNKS", 100)
    assert [int(counter.count([t])[0]) for t in texts[:600]] == expected[:600]
    with pytest.raises(ValueError):
        token_transducer.TokenTransducer({"a b": 1.0})


def test_token_counts_of_odd_rows(spark, files):
    rows = [(1, "Hello  world", "x"), (1, None, None), (None, "", "x"), (4, " ", "y")]
    got = token_transducer.count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string"), files[1], limit=1)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 0, 0, False), (1, 12, 3, True), (4, 1, 1, False), (None, 0, 0, False)]
    assert token_transducer.count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), files[1]).count() == 0


def _plain_alignment(aligner, text):
    """Tokens of both sides, groups, links, the groups written out and the links of each id pair."""
    sides = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    tokens = [[v.data[v.first[i] : v.first[i + 1]].tobytes() for i in ids] for v, ids in zip((aligner.bytes_a, aligner.bytes_b), sides)]
    if not text or any(b"".join(side) != (" " + text).encode() for side in tokens):
        return 0, 0, 0, 0, "", Counter()
    ends = [list(accumulate(map(len, side))) for side in tokens]
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in common]
    for side in (0, 1):
        for token, end in zip(sides[side], ends[side]):
            groups[bisect_left(common, end)][side].append(token)
    pairs = Counter((x, y) for a, b in groups for x in a for y in b)
    written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return len(sides[0]), len(sides[1]), len(groups), sum(pairs.values()), written, pairs


def test_tokens_align_as_in_a_plain_version(spark, files, texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 50)
    texts = texts[:1200] + texts[-4:]
    docs = [*enumerate(texts), (-1, None), (-2, texts[5]), (-2, texts[5]), (None, "the end")]
    aligner = token_alignment.TokenAligner(*files)
    plain = {text: _plain_alignment(aligner, text or "") for text in {t for _, t in docs}}
    count = Counter(pair for _, text in docs for pair in plain[text][5])
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    expected = Counter()
    for i, text in docs:
        *sizes, written, pairs = plain[text]
        best = sum(n for pair, n in pairs.items() if count[pair] == highest[pair[0]])
        digest = hashlib.sha256(written.encode()).hexdigest() if sizes[2] else ""
        expected[i, *sizes, best, sum(n * count[pair] for pair, n in pairs.items()), digest] += 1
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, key string").repartition(3)
    assert Counter(map(tuple, token_alignment.align_tokens(table, *files).collect())) == expected
    monkeypatch.setattr(measured, "BROADCAST_BYTES", -1)
    assert Counter(map(tuple, token_alignment.align_tokens(table, *files).collect())) == expected
    assert token_alignment.align_tokens(table.limit(0), *files).count() == 0


def _plain_trie(said, silent):
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(said.keys() | silent):
        for depth in range(len(said.get(conv, ())) + 1):
            members[tuple(said.get(conv, ())[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(said.get(c, ())) == len(node)).encode()).hexdigest()
    return Counter((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], digest(n))
                   for n in members)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(3)
    said = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bé", "𝄞!"])) for _ in range(rng.randrange(1, 6))] for c in range(-3, 300)}
    said |= {c: said[7] for c in range(1000, 1200)} | {2000: [("user", "a")] * 400}
    rows = [(c, None if i == 0 else i, role or None, text or None, 1) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody", 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int").repartition(5)
    silent = spark.createDataFrame([(7,), (5000,), (5000,), (None,)], "conv_id bigint")
    for limit in (measured.BROADCAST_BYTES, -1):
        monkeypatch.setattr(measured, "BROADCAST_BYTES", limit)
        assert Counter(map(tuple, conversation_trie.prefix_trie(turns).collect())) == _plain_trie(said, set())
    assert Counter(map(tuple, conversation_trie.prefix_trie(turns, silent).collect())) == _plain_trie(said, {7, 5000})
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
    assert conversation_trie.prefix_trie(turns.limit(0), silent.where("conv_id = 7")).count() == 1
