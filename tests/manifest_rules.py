"""Plain-Python statements of the manifest rules, used as brute-force
statements for the Spark jobs."""

from __future__ import annotations

import json
import math
import re
import string

CHECKSUM_ON = {"True", "true", "Yes", "yes", "Y", "y", "1"}
SPEC = re.compile(r"(?:[^%]|%[YymdHMSj])+")


def is_int(x):
    if isinstance(x, bool):
        return False
    if isinstance(x, int):
        return True
    return isinstance(x, float) and math.isfinite(x) and x.is_integer()


def option_errors(obj, prefix):
    out = []
    for k in ("checksum", "kms_key_arn"):
        if k in obj and not isinstance(obj[k], str):
            out.append((f"{prefix}/{k}", "type"))
    for k in ("chunk_size", "max_workers"):
        if k in obj and not is_int(obj[k]):
            out.append((f"{prefix}/{k}", "type"))
    return out


def errors(payload):
    try:
        v = json.loads(payload)
    except ValueError:
        return [("", "parse")]
    if not isinstance(v, dict):
        return [("", "type")]
    out = []
    if "objects" not in v:
        out.append(("/objects", "required"))
    elif not isinstance(v["objects"], list):
        out.append(("/objects", "type"))
    elif not v["objects"]:
        out.append(("/objects", "min_items"))
    else:
        for i, item in enumerate(v["objects"]):
            p = f"/objects/{i}"
            if not isinstance(item, dict):
                out.append((p, "type"))
                continue
            for k in ("source_uri", "target_uri"):
                if k not in item:
                    out.append((f"{p}/{k}", "required"))
                elif not isinstance(item[k], str):
                    out.append((f"{p}/{k}", "type"))
            out += option_errors(item, p)
    if "defaults" in v:
        if not isinstance(v["defaults"], dict):
            out.append(("/defaults", "type"))
        else:
            out += option_errors(v["defaults"], "/defaults")
    return sorted(out)


def expand(uri, ts):
    try:
        fields = [f for f in string.Formatter().parse(uri) if f[1] is not None]
    except ValueError:
        return None
    names = {f[1] for f in fields}
    if any(f[1] not in ("", "0") or f[3] is not None or not SPEC.fullmatch(f[2] or "") for f in fields):
        return None
    if len(names) > 1 or sum(1 for f in fields if f[1] == "") > 1:
        return None
    try:
        return uri.format(ts)
    except (IndexError, KeyError, ValueError):
        return None


def split(uri):
    if uri is None or "://" not in uri:
        return None, None
    rest = uri.split("://", 1)[1]
    bucket, _, key = rest.partition("/")
    key = ("/" + key if _ else "").lstrip("/")
    key = re.split(r"[?#]", key, maxsplit=1)[0]
    return bucket, key


def resolve(manifest_id, payload, ts):
    v = json.loads(payload)
    d = v.get("defaults", {})
    rows = []
    for i, item in enumerate(v["objects"]):
        def opt(k, default):
            return item.get(k, d.get(k, default))
        src, tgt = expand(item["source_uri"], ts), expand(item["target_uri"], ts)
        ok = src is not None and tgt is not None
        sb, sk = split(src) if ok else (None, None)
        tb, tk = split(tgt) if ok else (None, None)
        kms = opt("kms_key_arn", None)
        rows.append(dict(
            manifest_id=manifest_id, seq=i + 1, source_uri=src if ok else None, target_uri=tgt if ok else None,
            source_bucket=sb, source_key=sk, target_bucket=tb, target_key=tk,
            chunk_size=int(opt("chunk_size", 67108864)), max_workers=int(opt("max_workers", 2)),
            checksum=opt("checksum", None) in CHECKSUM_ON, kms_key_arn=kms,
            sse_mode="aws:kms" if isinstance(kms, str) and kms.startswith("arn:aws") else "AES256",
            error=None if ok else "template",
        ))
    return rows
