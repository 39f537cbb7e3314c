"""Rules with known answers, and what a host's labelled pages do to the rest of it."""

from martflow.llm import url_filter


def test_hosts_paths_and_rules(documents_of):
    cases = [
        ("http://A.Example.com/en/x?y#z", "a.example.com", "/en/x", "example.com/en/", "block"),
        ("https://www.EXAMPLE.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://b.www.example.com/en/1", "b.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://x.net/es/1", "x.net", "/es/1", "net/es/", "block"),
        ("http://x.net/ES/1", "x.net", "/ES/1", None, "allow"),
        ("http://x.com", "x.com", "", None, "allow"),
        ("http://x.com?a=/en/", "x.com", "", None, "allow"),
        ("x://y://z/p", "y:", "//z/p", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://É.net/\n/a#b", "É.net", "/\n/a", None, "allow"),
    ]
    rows = [(i, case[0], None, "clash") for i, case in enumerate(cases)]
    got = url_filter.judge(documents_of(rows, "page_id long, url string, bad int, host string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: case[1:] for i, case in enumerate(cases)}
    assert url_filter.judge(documents_of([], "page_id long, url string, bad int")).count() == 0


def test_reputation_needs_evidence(documents_of):
    rows = [(f"http://h{i}.fine{i % 9}.org/{k}", int(k == 0 and i % 3 == 0)) for i in range(60) for k in range(10)]
    rows += [(f"http://a.junk.org/{k}", int(k > 1)) for k in range(60)]
    rows += [("http://one.org/1", 1), ("http://one.org/2", None), ("http://a.junk.org/new", None)]
    pages = documents_of([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, bad int")
    verdicts = {(r.host, r.verdict) for r in url_filter.judge(pages).collect()}
    assert {host for host, verdict in verdicts if verdict == "block"} == {"a.junk.org"}


def test_own_pages_are_not_their_hosts_prior(spark):
    few = spark.createDataFrame([("bad.example.org", 1.0)] * 3, "host string, bad double")
    many = spark.createDataFrame([("bad.example.org", 1.0)] * 300, "host string, bad double")
    good = spark.createDataFrame([(f"h{i % 20}.com", 0.0) for i in range(200)], "host string, bad double")
    for others in (good, good.limit(0)):
        least = [
            {r.host: r.least_rate for r in url_filter.host_reputation(rows.unionByName(others)).collect()}["bad.example.org"]
            for rows in (few, many)
        ]
        assert least[0] < url_filter.MAX_BAD_RATE < least[1]


def test_reputation_equals_a_plain_calculation(spark):
    pages = {"a.x.com": (8, 6), "b.x.com": (5, 1), "y.com": (9, 0), "z.net": (4, 4), "new.x.com": (0, 0)}
    rows = [(h, float(i < bad) if n else None) for h, (n, bad) in pages.items() for i in range(max(n, 1))]
    outcomes = spark.createDataFrame(rows, "host string, bad double")
    domain = {h: ".".join(h.split(".")[-2:]) for h in pages}
    suffix = {h: h.split(".")[-1] for h in pages}

    def total(hosts):
        return sum(pages[h][0] for h in hosts), sum(pages[h][1] for h in hosts)

    def hold(level):
        groups = {g: total([h for h in pages if level[h] == g]) for g in set(level.values())}
        frame = spark.createDataFrame([(n, float(b)) for n, b in groups.values()], "n long, bad double")
        return url_filter._hold(frame, 11 / 26)

    found = {r.host: r.rate for r in url_filter.host_reputation(outcomes).collect()}
    for host, (n, bad) in pages.items():
        elsewhere = total([h for h in pages if suffix[h] != suffix[host]])
        other_domains = total([h for h in pages if suffix[h] == suffix[host] and domain[h] != domain[host]])
        siblings = total([h for h in pages if domain[h] == domain[host] and h != host])
        prior = elsewhere[1] / elsewhere[0]
        for (size, count), weight in ((other_domains, hold(suffix)), (siblings, hold(domain)), ((n, bad), hold({h: h for h in pages}))):
            prior = (count + prior * weight) / (size + weight)
        assert abs(found[host] - prior) < 1e-9
