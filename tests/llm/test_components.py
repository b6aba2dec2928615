import random

from folio.llm.components import connected_components


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1200))
    scattered = rng.sample(range(2000, 9000), 150)
    links = [*zip(chain, chain[1:]), *zip(scattered, scattered[1:]), *((50, i) for i in range(51, 400))]
    links += [(b, a) for a, b in links[:50]] + [(7, 7), (None, 3), (3, None), (50, 51)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {**{i: 1000 for i in chain}, **{i: min(scattered) for i in scattered}, **{i: 50 for i in range(50, 400)}}
    assert got == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
