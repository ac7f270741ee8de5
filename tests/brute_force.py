"""A plain-Python decoder of scanner reports, used as an independent check of the Spark jobs.

It decodes one document at a time with the standard library and applies the
same typing, identity and dedup rules directly, with no Spark expressions.
"""

from __future__ import annotations

import json
import re

# Unicode White_Space: TAB..CR, SPACE, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE,
# LINE and PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
         + "\u2028\u2029\u202f\u205f\u3000")


def trim(s: str) -> str:
    return s.strip(SPACE)


class Invalid(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def load(raw):
    """The decoded root, or raise Invalid when raw is not exactly one JSON value."""
    if raw is None:
        raise Invalid()
    try:
        return json.loads(raw, parse_constant=_reject_constant)
    except ValueError as e:
        raise Invalid() from e


def is_str(v):
    return v is None or isinstance(v, str)


def is_obj(v):
    return v is None or isinstance(v, dict)


def is_arr(v):
    return v is None or isinstance(v, list)


def get(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def metadata_ok(root) -> bool:
    if not is_obj(root):
        return False
    if not (is_str(get(root, "ArtifactName")) and is_str(get(root, "ArtifactType"))):
        return False
    meta = get(root, "Metadata")
    if not is_obj(meta) or not is_str(get(meta, "ImageID")):
        return False
    for k in ("RepoTags", "RepoDigests"):
        arr = get(meta, k)
        if not is_arr(arr) or not all(is_str(x) for x in (arr or [])):
            return False
    return True


def results_ok(root, section_fields, entry_fields) -> bool:
    res = get(root, "Results")
    if not is_arr(res):
        return False
    for s in res or []:
        if not is_obj(s) or not all(is_str(get(s, f)) for f in section_fields):
            return False
        vs = get(s, "Vulnerabilities")
        if not is_arr(vs):
            return False
        for e in vs or []:
            if not is_obj(e) or not all(is_str(get(e, f)) for f in entry_fields):
                return False
    return True


def entries(root):
    for si, s in enumerate(get(root, "Results") or []):
        for ei, e in enumerate(get(s, "Vulnerabilities") or []):
            yield si, ei, s, e


def text(obj, key) -> str:
    v = get(obj, key)
    return v if isinstance(v, str) else ""


def split_ref(ref):
    """Name and tag of an image reference, read from left to right."""
    text = trim(ref or "")
    name, _, tag = text.rpartition(":")
    loose = (name, tag) if name + tag != text and "/" not in tag else (text, "")
    head, at, digest = text.partition("@")
    if at and not (digest.startswith("sha256:") and len(digest) == 71 and set(digest[7:]) <= set("0123456789abcdef")):
        return loose
    folders = head.split("/")
    host = "docker.io"
    if len(folders) > 1 and (folders[0] == "localhost" or "." in folders[0] or ":" in folders[0] or not folders[0].islower() and folders[0].lower() != folders[0]):
        host = folders.pop(0)
        if host == "index.docker.io":
            host = "docker.io"
    folders[-1], colon, tag = folders[-1].partition(":")
    good = all(re.fullmatch("[a-z0-9]+((__|[._]|-+)[a-z0-9]+)*", f) for f in folders)
    good = good and all(re.fullmatch("[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?", f) for f in host.split(":")[0].split("."))
    good = good and (":" not in host or host.count(":") == 1 and re.fullmatch("[0-9]+", host.split(":")[1]))
    good = good and (not colon or re.fullmatch("[A-Za-z0-9_][A-Za-z0-9_.-]{0,127}", tag))
    if not good or len("/".join([host, *(["library"] if host == "docker.io" and len(folders) == 1 else []), *folders])) > 255:
        return loose
    if host == "docker.io":
        return "/".join(folders[1:] if len(folders) == 2 and folders[0] == "library" else folders), tag
    return "/".join([host, *folders]), tag


def first(*vals):
    for v in vals:
        if v:
            return v
    return ""


def decode(report_id, raw, image_override=None, tag_override=None, digest_override=None) -> dict:
    """Everything ingest derives from one report."""
    out = {"report_id": report_id}
    try:
        root = load(raw)
    except Invalid:
        out["reject_reason"] = "invalid_json"
        return out
    if not metadata_ok(root):
        out["reject_reason"] = "invalid_metadata"
        return out
    meta = get(root, "Metadata")
    tags = get(meta, "RepoTags") or []
    digests = get(meta, "RepoDigests") or []
    t_name, t_tag = split_ref(tags[0]) if tags else ("", "")
    a_name, a_tag = split_ref(get(root, "ArtifactName") or "")
    out["resolved"] = (first(t_name, a_name), first(t_tag, a_tag),
                       first(get(meta, "ImageID") or "", (digests[0] or "") if digests else ""))
    name = trim(image_override if image_override else out["resolved"][0])
    tag = tag_override if tag_override else out["resolved"][1]
    digest = digest_override if digest_override else out["resolved"][2]
    out["identity"] = (name, tag, digest)
    out["reject_reason"] = "missing_image_name" if name == "" else None
    counts = dict.fromkeys(["CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN"], 0)
    if results_ok(root, [], ["Severity"]):
        for _, _, _, e in entries(root):
            sev = trim(text(e, "Severity")).upper()
            counts[sev if sev in counts and sev != "UNKNOWN" else "UNKNOWN"] += 1
    out["counts"] = tuple(counts[k] for k in ["CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN"])
    findings = []
    fields = ["VulnerabilityID", "PkgName", "InstalledVersion", "FixedVersion", "Severity", "Title"]
    if results_ok(root, [], fields):
        seen = set()
        for _, _, _, e in entries(root):
            cve, pkg = text(e, "VulnerabilityID"), text(e, "PkgName")
            if not cve or not pkg or (cve + "|" + pkg) in seen:
                continue
            seen.add(cve + "|" + pkg)
            findings.append((cve, pkg, text(e, "InstalledVersion"), text(e, "FixedVersion"),
                             trim(text(e, "Severity")).upper(), text(e, "Title")))
    out["findings"] = findings
    return out


def view_rows(scan_id, name, tag, raw):
    """Raw detail rows of one stored scan, or None when the detail decoder refuses it."""
    try:
        root = load(raw)
    except Invalid:
        return None
    fields = ["VulnerabilityID", "PkgName", "InstalledVersion", "PkgVersion", "FixedVersion", "Severity", "Title"]
    if not isinstance(root, (dict, type(None))) or not results_ok(root, ["Target", "Class", "Type"], fields):
        return None
    rows = []
    for si, ei, s, e in entries(root):
        pv = text(e, "InstalledVersion") or text(e, "PkgVersion")
        rows.append((scan_id, si, ei, name, tag, text(s, "Target"), text(s, "Class"), text(s, "Type"),
                     text(e, "VulnerabilityID"), text(e, "PkgName"), pv, pv, text(e, "FixedVersion"),
                     text(e, "Severity"), text(e, "Title")))
    return rows


def backfill_counts(raw):
    root = load(raw)
    counts = dict.fromkeys(["CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN"], 0)
    res = get(root, "Results")
    for s in res if isinstance(res, list) else []:
        vs = get(s, "Vulnerabilities")
        for e in vs if isinstance(vs, list) else []:
            v = get(e, "Severity")
            if v is None:
                continue
            sev = (v if isinstance(v, str) else json.dumps(v)).upper()
            counts[sev if sev in ("CRITICAL", "HIGH", "MEDIUM", "LOW") else "UNKNOWN"] += 1
    return tuple(counts[k] for k in ["CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN"])
