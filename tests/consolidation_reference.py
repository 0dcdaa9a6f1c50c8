"""Plain-Python versions of the consolidation steps, for tests on small corpora.

They follow the written rules directly, row by row, with no shared code with the Spark
operators, so agreement between the two is evidence for both.
"""

from __future__ import annotations

import collections
import re

import pandas as pd

SEP = re.compile("[ \t\n\r]")


def words(t: str) -> list[str]:
    return [p.strip() for p in SEP.split(t) if p.strip()]


def squish(t: str) -> str:
    return " ".join(words(t))


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and v != v)


def num_text(n: float) -> str | None:
    if _missing(n):
        return None
    if n == int(n):
        return str(int(n))
    return repr(n)


def cell_text(r) -> str | None:
    k = r["kind"]
    if k in ("string", "error"):
        return r["s"]
    if k == "int":
        return None if _missing(r["i"]) else str(int(r["i"]))
    if k in ("float", "datetime"):
        return num_text(r["n"])
    if k == "bool":
        return None if _missing(r["b"]) else "true" if r["b"] else "false"
    return None


def family(name: str) -> str:
    b = name.encode()
    if len(b) <= 9:
        return name
    stem = name.rsplit(".", 1)[0] if "." in name else name
    sb = stem.encode()
    if len(sb) > 5 and sb[-3:-2] == b"-":
        x = sb[:-5].rstrip(b"_")
        x = x[:-3] if len(x) >= 3 else b""
        x = x.rstrip(b"_")
        return x.decode(errors="replace") if x else stem
    return stem


def signature_sheet(name: str, n_sheets: int) -> bool:
    x = name.strip().lower()
    aux = (x.startswith("desp") or "glosario" in x or "siglas" in x or "diccionario" in x or "datos" in x
           or ("cat" in x and "logo" in x) or ("hoja" in x and n_sheets > 1))
    return not aux


def token(s: str) -> str:
    out = []
    for w in words((s or "").strip())[:3]:
        ch = next((c for c in w if c.isalpha()), None)
        out.append(ch.lower()[0] if ch else "\u0000")
    return "".join(out)


def run(cells: pd.DataFrame) -> dict:
    cells = cells.where(pd.notna(cells), None)
    real = cells[cells["row_idx"].notna()].copy()
    real["row_idx"] = real["row_idx"].astype(int)
    real["col_idx"] = real["col_idx"].astype(int)
    paths = cells.groupby("path")["file_ord"].min().to_dict()
    fam = {p: family(p.rsplit("/", 1)[-1]) for p in paths}

    # signatures
    first = {}
    for p, o in sorted(paths.items(), key=lambda kv: (kv[1], kv[0])):
        first.setdefault(fam[p], p)
    sig = {}
    sig_rows = []
    for f, p in first.items():
        c = real[real["path"] == p]
        sheets = cells[cells["path"] == p].groupby("sheet_idx").agg(sheet=("sheet", "min"), n=("n_sheets", "min"))
        lists = []
        for sidx, srow in sheets.sort_index().iterrows():
            if not signature_sheet(srow["sheet"], srow["n"]):
                continue
            sc = c[c["sheet_idx"] == sidx]
            anchors = sc[(sc["col_idx"] == 0) & (sc["kind"] == "string")]
            anchors = anchors[anchors["s"].map(lambda v: v is not None and v.strip() != "")]
            if anchors.empty:
                continue
            hr = anchors["row_idx"].min()
            h = sc[(sc["row_idx"] == hr) & (sc["kind"] == "string")].sort_values("col_idx")
            toks = [token(v) for v in h["s"]]
            sig_rows.append((f, p, len(lists), srow["sheet"], toks))
            lists.append(toks)
        sig[f] = lists
    for f in set(fam.values()):
        sig.setdefault(f, [])

    def score(x, y):
        total = 0.0
        for a, b in zip(x, y):
            if len(a) > len(b):
                a, b = b, a
            m = max(len(a), len(b))
            total += 1.0 if m == 0 else 1.0 - sum(1 for e in b if e not in a) / m
        return total / len(x) if x else 1.0

    edges = {}
    fams = sorted(sig)
    for i, a in enumerate(fams):
        for b in fams[i + 1:]:
            if sig[a] == sig[b]:
                edges[(a, b)] = 1.0
            elif len(sig[a]) == len(sig[b]):
                s = max(score(sig[a], sig[b]), score(sig[b], sig[a]))
                if s >= 0.8:
                    edges[(a, b)] = s

    parent = {f: f for f in fams}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    comp = collections.defaultdict(list)
    for f in fams:
        comp[find(f)].append(f)
    group_of = {}
    for members in comp.values():
        name = sorted(members, key=lambda m: (-len(m.encode()), m))[0]
        for m in members:
            group_of[m] = name
    groups = {p: group_of[fam[p]] for p in paths}
    size = collections.Counter(groups.values())
    manifest = [(groups[p], "Incluido" if size[groups[p]] > 1 else "Descartado", p.rsplit("/", 1)[-1], p) for p in paths]

    # header rows and data rows for every sheet
    col0 = real[real["col_idx"] == 0]
    header_row = col0.groupby(["path", "sheet_idx"])["row_idx"].min().to_dict()
    anchored = set(zip(col0["path"], col0["sheet_idx"], col0["row_idx"]))

    def normal(r):
        k = r["kind"]
        if k == "string":
            t = r["s"] or ""
        elif k == "int":
            t = "" if _missing(r["i"]) else str(int(r["i"]))
        elif k == "float":
            t = num_text(r["n"]) or ""
        else:
            t = ""
        return squish(t).lower()

    profiles = {}
    data_rows = collections.defaultdict(set)
    for (p, s), hr in header_row.items():
        sc = real[(real["path"] == p) & (real["sheet_idx"] == s)]
        rows = sorted({r for (pp, ss, r) in anchored if pp == p and ss == s and r > hr})
        data_rows[(p, s)] = set(rows)
        hcols = sorted(sc[sc["row_idx"] == hr]["col_idx"])
        dc = sc[sc["row_idx"].isin(rows)]
        for c in hcols:
            cc = dc[dc["col_idx"] == c]
            vals = [normal(r) for _, r in cc.iterrows()] + [""] * (len(rows) - len(cc))
            profiles[(p, s, c)] = (len(cc), len(cc) == len(rows), len(set(vals)) <= 1)

    included = {p for p in paths if size[groups[p]] > 1}
    return {
        "families": fam, "signatures": sig_rows, "edges": edges, "groups": groups,
        "manifest": manifest, "profiles": profiles, "header_row": header_row,
        "data_rows": data_rows, "included": included, "real": real, "cells": cells,
    }


def vacuous_split(res: dict) -> dict:
    real, profiles = res["real"], res["profiles"]
    out = {}
    sheets_of = res["cells"].groupby(["path", "sheet_idx"])["sheet"].min().to_dict()
    for (p, s), rows in res["data_rows"].items():
        if p not in res["included"] or sheets_of[(p, s)].strip().lower().startswith("desp"):
            continue
        hcols = {c for (pp, ss, c) in profiles if pp == p and ss == s}
        sc = real[(real["path"] == p) & (real["sheet_idx"] == s) & real["row_idx"].isin(rows)]
        by_row = {k: g for k, g in sc.groupby("row_idx")}
        for r in rows:
            rc = by_row[r]
            keep = False
            for _, cell in rc.iterrows():
                c = cell["col_idx"]
                if c not in hcols:
                    continue
                filled, always, single = profiles[(p, s, c)]
                if single and always and filled != 1:
                    continue
                k = cell["kind"]
                # A number cell without a value counts as empty.
                if k == "float" and (_missing(cell["n"]) or cell["n"] == 0):
                    continue
                if k == "int" and (_missing(cell["i"]) or cell["i"] == 0):
                    continue
                if k == "string" and ((cell["s"] or "").strip() in ("", "0") or "#DIV/0!" in (cell["s"] or "")):
                    continue
                keep = True
                break
            out[(p, s, r)] = not keep
    return out


def unified_headers(res: dict) -> dict:
    """``{(group, sheet_key): [(position, header, hkey)]}`` and the display sheet names."""
    cells, real = res["cells"], res["real"]
    sheets = cells.groupby(["path", "sheet_idx"]).agg(sheet=("sheet", "min"), file_ord=("file_ord", "min")).reset_index()
    firsts = collections.defaultdict(dict)
    display = {}
    for _, sh in sheets.iterrows():
        p, s = sh["path"], sh["sheet_idx"]
        if p not in res["included"] or sh["sheet"].strip().lower().startswith("desp"):
            continue
        g, key = res["groups"][p], squish(sh["sheet"]).lower()
        cand = (sh["file_ord"], s, p, sh["sheet"])
        if (g, key) not in display or cand < display[(g, key)]:
            display[(g, key)] = cand
        if (p, s) not in res["header_row"]:
            continue
        hr = res["header_row"][(p, s)]
        hc = real[(real["path"] == p) & (real["sheet_idx"] == s) & (real["row_idx"] == hr)]
        for _, c in hc.iterrows():
            t = cell_text(c)
            hk = squish(t).lower() if t is not None else ""
            if not hk:
                continue
            order = (sh["file_ord"], c["col_idx"], p, s)
            cur = firsts[(g, key)].get(hk)
            if cur is None or order < cur[0]:
                firsts[(g, key)][hk] = (order, t)
    out = {}
    for gk, hs in firsts.items():
        ranked = sorted(hs.items(), key=lambda kv: kv[1][0])
        out[(gk[0], display[gk][3])] = [(i, v[1]) for i, (_, v) in enumerate(ranked)]
    return out


def consolidated_cells(res: dict, split: dict, unified: dict) -> list[tuple]:
    """Kept cells under their unified positions: ``(group, sheet, path, row_idx, position,
    kind)``."""
    cells, real = res["cells"], res["real"]
    sheet_of = cells.groupby(["path", "sheet_idx"])["sheet"].min().to_dict()
    pos = {}
    for (g, disp), hs in unified.items():
        key = squish(disp).lower()
        for i, h in hs:
            pos[(g, key, squish(h).lower())] = (disp, i)
    out = []
    by_row = {k: g for k, g in real.groupby(["path", "sheet_idx", "row_idx"])}
    heads_of = {}
    for (p, s, r), discarded in split.items():
        if discarded:
            continue
        g = res["groups"][p]
        key = squish(sheet_of[(p, s)]).lower()
        if (p, s) not in heads_of:
            hr = res["header_row"][(p, s)]
            heads_of[(p, s)] = {c["col_idx"]: cell_text(c) for _, c in by_row[(p, s, hr)].iterrows()}
        heads = heads_of[(p, s)]
        for _, c in by_row[(p, s, r)].iterrows():
            h = heads.get(c["col_idx"])
            if h is None:
                continue
            hit = pos.get((g, key, squish(h).lower()))
            if hit is None:
                continue
            out.append((g, hit[0], p, r, hit[1], c["kind"]))
    return out
