"""Files landed again under another name, against a comparison of all pairs. The files are made up."""

import random
from itertools import combinations

from tierhouse.sources.resent import resent_files


def brute_force(files):
    sets = {}
    for name, rows in files.items():
        found = set()
        for row in rows:
            fields = [f.strip(" ") for f in row]
            while fields and not fields[-1]:
                fields.pop()
            if fields:
                found.add(tuple(fields))
        sets[name] = found
    for a, b in combinations(sorted(sets), 2):
        both, small = len(sets[a] & sets[b]), min(len(sets[a]), len(sets[b]))
        if a.split("_")[1] == b.split("_")[1] and both and both * 10 >= small:
            yield a, b, len(sets[a]), len(sets[b]), both, len(sets[a]) == len(sets[b]) == both


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(9)
    common = [["every", "file", str(i)] for i in range(6)]
    row = lambda: [rng.choice(["a", " b", "c,d", "x\ny", ""]), str(rng.randrange(60)), rng.choice(["", "z "])]
    files = {}
    for i in range(30):
        kind = rng.choice(["raw_crm/sales_details_", "raw_erp/cust_az12_"])
        files[f"{kind}{i}.csv"] = [row() for _ in range(rng.choice([0, 1, 5, 20, 60]))] + rng.sample(common, rng.choice([0, 1, 6])) + [["", " "]]
    for i, name in enumerate(list(files)[:8]):
        again = files[name] * 2
        rng.shuffle(again)
        files[name.replace(".csv", f"_again{i}.csv")] = [[*r, ""] for r in again]
        files[name.replace(".csv", f"_part{i}.csv")] = again[:len(again) // 3] + [[name, str(n)] for n in range(9)]
    quoted = lambda f: '"' + f.replace('"', '""') + '"' if rng.random() < 0.3 or set(f) & set(",\n") else f
    texts = [(name, "head\n" + "\n".join(",".join(map(quoted, r)) for r in rows)) for name, rows in files.items()]
    got = resent_files(spark.createDataFrame([*texts, ("elsewhere/x.csv", texts[0][1])], "file_name string, content string")).collect()
    want = sorted(brute_force(files))
    assert sorted((r.file_name, r.other_file, r.records, r.other_records, r.shared_records, r.is_copy) for r in got) == want
    assert sum(w[-1] for w in want) >= 8 and {r.target_table for r in got} == {"crm_sales_details", "erp_cust_az12"}
