from fillrate.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# made-up addresses
CASES = {
    "http://a.NET": ("a.net", "", None, "allow"),
    "http://a.NET/x?y": ("a.net", "/x", "net/", "block"),
    "https://www.example.net/en/a": ("www.example.net", "/en/a", "example.net/en/", "allow"),
    "https://badexample.com/de/a": ("badexample.com", "/de/a", None, "allow"),
    "http://x.org/fr/xxx": ("x.org", "/fr/xxx", "org/fr/", "allow"),
    "http://x.org/xxx": ("x.org", "/xxx", None, "block"),
    "http://x.org/xxxl/sussex": ("x.org", "/xxxl/sussex", None, "allow"),
    "http://x.org/casino/casino": ("x.org", "/casino/casino", None, "allow"),
    "http://x.org/casino?poker": ("x.org", "/casino", None, "block"),
    "x.org/porn": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts(spark):
    pages = spark.createDataFrame([(u, "mine") for u in CASES], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, RULES).collect()}
    assert got == CASES
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_very_long_address():
    assert urls.term_hits("http://a.b/" + "poker-" * 100_000, ("xxx",), ("poker",)) == (0, 1)


def test_vocabulary_on_unseen_addresses(spark):
    # made-up addresses
    unwanted = ["http://royal-casino-bonus.example/", "http://poker.example/roulette/table", "http://x.example/best-betting-bookmakers",
                "https://cheap-tramadol.example/", "http://meds.example/viagra-cialis", "http://x.example/xanax/no-prescription",
                "http://sexy-nudes.example/", "http://x.example/pornographic/1", "http://x.example/replica-watches/cheap",
                "http://lotto-winners.example/", "http://x.example/keygens?cracked=1", "http://x.example/free-spins"]
    clean = ["http://news.example/lottery-funding", "http://shop.example/cheap-flights/winner", "http://x.example/alphabet/bets",
             "http://museum.example/nude-in-art", "http://x.example/adult-education/free", "http://clinic.example/pill-reminder",
             "http://essex.example/sussex", "http://x.example/how-to-win-at-chess", "http://x.example/bet/betting/bets",
             "http://x.example/cracked-screen-repair", "http://x.example/calendar/free-slots", "http://x.example/bingo-night"]
    pages = spark.createDataFrame([(u,) for u in unwanted + clean], "url string")
    blocked = {r.url for r in urls.judge_urls(pages, {}).collect() if r.verdict == "block"}
    assert blocked == set(unwanted)
