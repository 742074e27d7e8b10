"""Brute-force reference implementations shared by the operator and pipeline tests."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from gigatlas.llm.encoding import ID_TYPE


def exact_dedup_reference(texts):
    normalised = {
        doc_id: re.sub("[ \t-\r]+", " ", text) for doc_id, text in texts.items()
    }
    rows = set()
    for doc_id, text in normalised.items():
        group = [other_id for other_id in normalised if normalised[other_id] == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows.add((doc_id, min(group), len(group), doc_id == min(group), digest))
    return rows


def simhash_reference(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components_reference(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_dedup_reference(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components_reference(fingerprints, edges)


def pieces_of(doc_id, token_ids, capacity):
    ends = sorted(range(len(token_ids), 0, -capacity))
    for index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, index, start, end - start, np.array(
            token_ids[start:end], ID_TYPE
        ).tobytes()


def concat_and_chunk_reference(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        chunks = sequences[row["sequence_id"]]
        assert (
            row["offset"]
            == sum(chunk["length"] for chunk in chunks)
            <= capacity - row["length"]
        )
        chunks.append(row)
    return sequences


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash_reference(doc):
    values = (doc.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def _build_merkle_tree(nodes):
    """Return the root hash and each leaf's proof (its left and right siblings at every level)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for proof, (parent, offset) in zip(
            proofs, (divmod(pos, 3) for pos in positions)
        ):
            left = groups[parent][:offset]
            right = groups[parent][offset + 1 :]
            proof.append({"left": "".join(left), "right": "".join(right)})
        nodes, positions = [sha256_hex(*group) for group in groups], [
            pos // 3 for pos in positions
        ]
    return nodes[0], proofs


def manifest_reference(docs):
    """Return each document's id, source, leaf, subroot, root and proof from full Merkle trees."""
    leaves = defaultdict(list)
    for doc in docs:
        doc_id = doc["doc_id"]
        leaves[doc["source"]].append(
            (doc_id is not None, doc_id or 0, leaf_hash_reference(doc))
        )
    sources = sorted(
        leaves, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        _build_merkle_tree([leaf for *_, leaf in sorted(leaves[source])])
        for source in sources
    ]
    root, subroot_proofs = _build_merkle_tree([subroot for subroot, _ in trees])
    return [
        {
            "doc_id": doc_id if has_id else None,
            "source": source,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": leaf_proof + subroot_proof,
        }
        for source, (subroot, leaf_proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for (has_id, doc_id, leaf), leaf_proof in zip(
            sorted(leaves[source]), leaf_proofs
        )
    ]


def compute_root_from_proof(digest, proof):
    for step in proof:
        digest = sha256_hex(step["left"], digest, step["right"])
    return digest
