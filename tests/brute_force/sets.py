"""Brute-force connected components, greedy set cover and pairwise name similarity."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations


def find_connected_components(edges: Iterable[tuple]) -> list[tuple]:
    """Return (member, min member, member count, link count) from (member, link) edges, ignoring None links."""
    links_by_member = defaultdict(set)
    members_by_link = defaultdict(set)
    for member, link in edges:
        links_by_member[member] |= {link} - {None}
        members_by_link[link].add(member)
    component_by_member = {}
    for root in sorted(links_by_member):
        if root in component_by_member:
            continue
        members, links, queue = {root}, set(), [root]
        for member in queue:
            for link in links_by_member[member] - links:
                links.add(link)
                queue += members_by_link[link] - members
                members |= members_by_link[link]
        component_by_member |= {
            member: (member, root, len(members), len(links)) for member in members
        }
    return sorted(component_by_member.values())


def greedy_cover(items_by_option: dict, covered: set, max_steps: int) -> list[tuple]:
    """Run greedy set cover and return (step, option, gain, covered count) for each selected option."""
    choices = []
    for step in range(1, max_steps + 1):
        best = max(
            sorted(items_by_option),
            key=lambda option: len(items_by_option[option] - covered),
            default=None,
        )
        new_items = items_by_option.get(best, set()) - covered
        if not new_items:
            break
        covered = covered | new_items
        choices.append((step, best, len(new_items), len(covered)))
    return choices


def find_similar_names(
    names: Iterable[str], threshold: float
) -> dict[tuple[str, str], float]:
    """Return the case-insensitive trigram Jaccard similarity of each name pair that meets the threshold."""
    trigrams = {
        name: {name.lower()[i : i + 3] for i in range(len(name.lower()) - 2)}
        for name in names
    }
    pairs = combinations(sorted(name for name in trigrams if trigrams[name]), 2)
    similarities = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return {
        (a, b): similarity
        for a, b, similarity in similarities
        if similarity >= threshold
    }
