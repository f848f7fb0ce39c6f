"""Properties on generated inputs: partitioning never changes results; rights hold."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import event, project, table, user
from devpulse.plans.contributions import compute_contributions

LOGINS = ["ann", "bob", "Ann", "bob ", "cy"]
REPOS = ["o/a", "o/b", "o/c"]

feeds = st.lists(
    st.tuples(st.integers(1, 60), st.sampled_from(LOGINS), st.sampled_from(REPOS), st.integers(0, 50)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(feeds, st.integers(1, 9))
def test_contribution_state_ignores_partitioning(spark, feed, parts):
    # Made-up feed: ids repeat, logins differ only by case or a trailing space.
    users = table(spark, "users", [user("u1", "ann"), user("u2", "bob"), user("u3", "Ann")])
    projects = table(spark, "projects", [project("p1", "o/a,o/b"), project("p2", " o/b")])
    repositories = table(spark, "repositories", [])
    events = table(spark, "github_events", [event(str(i), login, repo, str(1000 + t)) for i, login, repo, t in feed])

    def state(frame):
        rows = compute_contributions(users, projects, repositories, frame).rows.collect()
        return sorted(tuple(str(v) for v in r) for r in rows)

    assert state(events.coalesce(1)) == state(events.repartition(parts))


requests = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "u3", "ghost"]),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.lists(st.sampled_from(["u1", "u2", "u3", "a@x.example", "x"]), max_size=4)),
        st.one_of(st.none(), st.lists(st.sampled_from(["h1", "h2", "h9"]), max_size=3)),
    ),
    min_size=1,
    max_size=20,
)
