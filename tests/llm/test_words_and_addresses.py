"""Address filter, spelling variants and token alignment against plain versions, on rows made up for the tests."""

import collections
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from airtrail.llm.perfect_hash import PerfectHash
from airtrail.llm.spelling_variants import spelling_variants
from airtrail.llm.token_alignment import align_tokenizers
from airtrail.llm.url_filter import build_cascade, filter_urls

RULES = "verdict string, host string, path string"


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fitting = [(len(h) + len(p), len(h), v == "block", h + p, v) for v, h, p in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


@pytest.mark.parametrize("max_keys", [1 << 25, 40])
def test_addresses_follow_the_longest_rule(spark, max_keys):
    rng = random.Random(5)
    hosts = ["".join(rng.choices("ab", k=2)) + "." + rng.choice(["com", "net", "b.com"]) for _ in range(40)] + ["com", "b.com", "é.net"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/é"]
    rules = [(rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths)) for _ in range(90)]
    rules += [rules[0], ("allow", "both.org", "/"), ("block", "both.org", "/")]
    urls = [f"https://{rng.choice(['', 'w.', 'x.y.'])}{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '?q=/a', '#/b', 'c'])}" for _ in range(600)]
    urls += [None, "", "no address", "://", "http://", "http://both.org/x", "x://a://b.com/a", "http://com./", "http://aa.com:80/a", "http://b.com/" + "y" * 50000]
    pages = spark.createDataFrame([(i % 600, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    listed = spark.createDataFrame(rules + [(None, "com", "/"), ("block", None, "/"), ("block", "com", None)], RULES)
    got = filter_urls(pages, listed, max_keys=max_keys).select("url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(urls)
    for row in got:
        assert tuple(row)[1:] == plain_verdict(row["url"], rules), row["url"][:80]


def test_no_rules_allow_everything(spark):
    pages = spark.createDataFrame([("http://a.com/",), (None,)], "url string")
    got = filter_urls(pages, spark.createDataFrame([], RULES)).select("rule", "verdict").collect()
    assert [tuple(r) for r in got] == [(None, "allow")] * 2
    assert filter_urls(pages.limit(0), spark.createDataFrame([("block", "com", "/")], RULES)).count() == 0


def test_filter_cascade_knows_every_key_of_the_corpus(spark):
    keys = spark.range(60000).selectExpr("id", "xxhash64(id) AS first", "xxhash64(id, 1) AS second")
    listed = keys.where("id % 20 = 0")
    cascade = build_cascade(listed.drop("id"), keys.drop("id"))
    rows = keys.toPandas()
    assert len(cascade.levels) > 2
    assert (cascade.contains(rows["first"].to_numpy(), rows["second"].to_numpy()) == (rows["id"] % 20 == 0).to_numpy()).all()


def test_spelling_variants(spark):
    rng = random.Random(7)
    letters = "abcdefghé"
    base = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(40)] + ["ÉCOLE" + "x" * 3, "long" * 700]
    words = ["bedrock"] * 130 + ["bedrack"] * 25 + ["bidrack"] * 5
    for word in base:
        words += [word] * rng.choice([5, 30, 200] if len(word) < 100 else [30])
        for _ in range(8):
            k, c = rng.randrange(len(word)), rng.choice(letters)
            words += [rng.choice([word[:k] + word[k + 1:], word[:k] + c + word[k:], word[:k] + c + word[k + 1:]])] * rng.choice([1, 5, 6, 25])
    rng.shuffle(words)
    texts = [" 1".join(w if rng.random() < .9 else w.upper() if w.isascii() else w for w in words[i::9]) for i in range(9)] + [None, "", "12 -"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    counts = collections.Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        same = len(os.path.commonprefix([a, b]))
        return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]

    partners = {a: [b for b in counts if near(a, b)] for a in counts}
    form = {a: min(bs, key=lambda b: (-counts[b], b), default=None) for a, bs in partners.items()}
    form = {a: b if b and counts[b] >= 5 * counts[a] else None for a, b in form.items()}
    want = set()
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        want.add((a, form[a], root, counts[a], len(partners[a]), counts.get(form[a])))
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(got) == len(counts) and set(got) == want
    assert any(a != root and form[a] != root for a, _, root, *_ in want)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).choice(1 << 40, 30000, replace=False)
    assert sorted(PerfectHash(keys)(keys)) == list(range(len(keys)))
    assert PerfectHash(keys[:0])(keys[:3]).tolist() == [-1] * 3


def plain_alignment(text, a, b):
    """Links and groups found by walking along both token lists."""
    whole = (" " + (text or "")).encode()
    sides = [a(text), b(text)] if text else [[], []]
    if any(b"".join(t for _, t in side) != whole for side in sides):
        sides = [[], []]
    ends = [{0}, {0}]
    spans = []
    for k, side in enumerate(sides):
        at = 0
        spans.append([])
        for i, token in side:
            spans[k].append((i, at, at + len(token)))
            at += len(token)
            ends[k].add(at)
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    cuts = sorted(ends[0] & ends[1])
    groups = ["|".join(",".join(str(i) for i, s, e in side if lo <= s < hi) for side in spans) for lo, hi in zip(cuts, cuts[1:])]
    return len(spans[0]), len(spans[1]), len(groups), links, ";".join(groups)


@pytest.mark.parametrize("max_pairs", [1 << 22, 20])
def test_token_alignment(spark, max_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}

    def a(text):
        return [(i, bytes(letters[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + text, add_special_tokens=False).ids]

    def b(text):
        return [(i, bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode())
                for i in piece.encode(text)]

    texts = [None, "", " ", "Hello tokenizers, hello!", "naïve  café\n\t déjà-vu", "<|endoftext|> is plain text here", "a▁b is not reproduced",
             "日本語 and 😀", "\x00 <s> </s>", "Hello tokenizers, hello!", "x" * 3000, "internationalisation of antidisestablishmentarianism " * 4]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, groups string")
    plain = [plain_alignment(t, a, b) for t in texts]
    counts = collections.Counter(link for p in plain for link in p[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    got = {r["doc_id"]: r for r in align_tokenizers(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model", max_pairs=max_pairs).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, n_groups, links, groups) in enumerate(plain):
        want = (n_a, n_b, n_groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        assert tuple(got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) == want
    assert align_tokenizers(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").count() == 0
