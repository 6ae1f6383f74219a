"""Reference prefix trie built by enumerating every prefix of every conversation."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Return the (role, text) pairs in turn order for each non-null conversation ID."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def reference_trie_nodes(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return the expected output rows of ``describe_nodes``."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]

    def describe_node(prefix: tuple) -> tuple:
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = [
            str(c)
            for c in ids_by_prefix[prefix]
            if len(conversations[c]) == len(prefix)
        ]
        return (
            ids_by_prefix[prefix][0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids_by_prefix[prefix]),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
        )

    return list(map(describe_node, ids_by_prefix))
