"""One-request-at-a-time models of the bulk chat changes, used as references."""

from __future__ import annotations

import json

import pandas as pd


def _payload(text):
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return {}
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def register_model(accounts: pd.DataFrame, requests: pd.DataFrame) -> list[tuple]:
    names, emails = set(accounts.username), set(accounts.email)
    out = []
    for r in requests[requests.kind == "register"].sort_values("seq").itertuples():
        p = _payload(r.payload)
        u, e = p.get("username"), p.get("email")
        if not u or not e:
            out.append((r.seq, u, e, False, "missing_field"))
        elif u in names:
            out.append((r.seq, u, e, False, "username_taken"))
        elif e in emails:
            out.append((r.seq, u, e, False, "email_taken"))
        else:
            names.add(u)
            emails.add(e)
            out.append((r.seq, u, e, True, None))
    return out


FIELDS = [("firstName", "first_name"), ("lastName", "last_name"), ("email", "email"), ("bio", "bio"),
          ("phoneNumber", "phone_number")]


def patch_model(accounts: pd.DataFrame, requests: pd.DataFrame) -> list[tuple]:
    state = {int(r.id): {v: getattr(r, v) for _, v in FIELDS} for r in accounts.itertuples()}
    touched = {}
    for r in requests[requests.kind == "update_profile"].sort_values("seq").itertuples():
        if pd.isna(r.actor_id) or int(r.actor_id) not in state:
            continue
        a = int(r.actor_id)
        p = _payload(r.payload)
        e = p.get("email")
        if e is not None and e != state[a]["email"] and any(b != a and s["email"] == e for b, s in state.items()):
            continue
        for k, v in FIELDS:
            x = p.get(k)
            if x is None or (k == "phoneNumber" and x == ""):
                continue
            state[a][v] = x
        touched[a] = r.received_at
    return [(a, *[state[a][v] for _, v in FIELDS], pd.Timestamp(t).to_pydatetime()) for a, t in sorted(touched.items())]


def account_model(accounts: pd.DataFrame, requests: pd.DataFrame) -> tuple[list[tuple], list[int]]:
    """Signups and email updates applied together: signup decisions, and the accepted updates that set an email."""
    names = set(accounts.username)
    emails = {int(r.id): r.email for r in accounts.itertuples()}
    signups, updates = [], []
    for r in requests[requests.kind.isin(["register", "update_profile"])].sort_values("seq").itertuples():
        p = _payload(r.payload)
        u, e = p.get("username"), p.get("email")
        if r.kind == "register":
            reason = ("missing_field" if not u or not e else "username_taken" if u in names
                      else "email_taken" if e in emails.values() else None)
            if reason is None:
                names.add(u)
                emails[f"new {r.seq}"] = e
            signups.append((r.seq, reason))
        elif e is not None and not pd.isna(r.actor_id) and int(r.actor_id) in emails:
            a = int(r.actor_id)
            if e == emails[a] or all(b == a or held != e for b, held in emails.items()):
                emails[a] = e
                updates.append(r.seq)
    return signups, updates
