"""Plain versions that several tests compare with."""


def connected(nodes, pairs):
    """Smallest node reachable from each node, by plain repetition."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least
