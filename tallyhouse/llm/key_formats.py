"""Structural detection of private keys and signed tokens in encoded data."""

import base64
import json
import re
from contextlib import suppress

# DER tags (ITU-T X.690).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20

OPENSSH_MAGIC = b"openssh-key-v1\0"
PEM_FILE_PATTERN = re.compile(
    rb"-----BEGIN [A-Z ]+-----([\w\s+/]++)[\w\s+/=]*+-----END [A-Z ]+-----\s?"
)

# OpenPGP (RFC 4880): secret key packet headers, and the algorithms whose key material starts
# with a multiprecision integer or a curve OID.
PGP_SECRET_KEY_HEADERS = (b"\x94", b"\x95", b"\x96", b"\xc5")
PGP_INTEGER_ALGORITHMS = (1, 2, 3, 16, 17)
PGP_CURVE_ALGORITHMS = (18, 19, 22)

# Signature sizes in bytes by JSON Web Signature algorithm (RFC 7518 and RFC 8037).
RSA_SIGNATURE_BYTES = range(128, 2049)
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), RSA_SIGNATURE_BYTES
    ),
}


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe Base64, dropping any trailing partial byte."""
    return base64.urlsafe_b64decode(encoded + "A" * (-len(encoded) % 4))[
        : len(encoded) * 6 // 8
    ]


def may_start_key(prefix: bytes) -> bool:
    """Return whether the prefix could start a key, as a cheap check before full decoding."""
    return prefix.startswith(
        (bytes([SEQUENCE]), OPENSSH_MAGIC[:4], b"----", *PGP_SECRET_KEY_HEADERS)
    )


def detect_private_key(data: bytes | memoryview) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of ``data``, or None.

    Also detects complete PEM files, which are often Base64-encoded again in configuration.
    Public keys, certificates and keys with inconsistent nested lengths are rejected.
    """
    data, prefix = memoryview(data), bytes(data[: len(OPENSSH_MAGIC)])
    try:
        if pem_match := PEM_FILE_PATTERN.match(data):
            inner_key = detect_private_key(
                decode_base64("".join(pem_match[1].decode().split()))
            )
            return inner_key and (inner_key[0], pem_match.end())
        if prefix.startswith(PGP_SECRET_KEY_HEADERS):
            return _detect_pgp_key(data)
        return (
            _detect_openssh_key(data)
            if prefix == OPENSSH_MAGIC
            else _detect_der_key(data)
        )
    except ValueError:
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the header is a JSON object whose ``alg`` matches the signature length."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return len(decode_base64(signature)) in SIGNATURE_BYTES.get(algorithm, ())


def _detect_der_key(data: memoryview) -> tuple[str, int] | None:
    tag, body, rest = _read_der_element(data)
    if tag != SEQUENCE:
        return None
    fields = _read_der_elements(body)
    stack = list(fields)
    while stack:
        tag, content = stack.pop()
        if tag & DER_CONSTRUCTED_BIT:
            stack += _read_der_elements(content)
    kind = _der_key_kind(fields)
    return (kind, len(data) - len(rest)) if kind else None


def _der_key_kind(fields: list[tuple[int, memoryview]]) -> str | None:
    """Match a DER sequence against the RFC 8017, RFC 5915, RFC 5958 and DSA key layouts."""
    tags = [tag for tag, _ in fields]

    def has_algorithm_oid(index: int) -> bool:
        return fields[index][1][:1] == bytes([OBJECT_ID])

    if tags == [SEQUENCE, OCTET_STRING] and has_algorithm_oid(0):
        has_parameters = SEQUENCE in (
            tag for tag, _ in _read_der_elements(fields[0][1])
        )
        return "encrypted_key" if has_parameters else None
    if tags[:1] != [INTEGER] or fields[0][1] not in (b"\0", b"\1"):
        return None
    if tags[1:3] == [SEQUENCE, OCTET_STRING] and has_algorithm_oid(1):
        return "pkcs8_key"
    if tags[1:2] == [OCTET_STRING] and 20 <= len(fields[1][1]) <= 72:
        return "ec_key"
    if tags[:9] == [INTEGER] * 9:
        return "rsa_key"
    return "dsa_key" if tags == [INTEGER] * 6 else None


def _read_der_elements(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse all of ``data`` into (tag, content) pairs, allowing no trailing bytes."""
    elements = []
    while data:
        tag, content, data = _read_der_element(data)
        elements.append((tag, content))
    return elements


def _read_der_element(data: memoryview) -> tuple[int, memoryview, memoryview]:
    (tag, length), rest = _read_bytes(data, 2)
    if length & 0x80:
        length_bytes, rest = _read_bytes(rest, length & 0x7F)
        length = int.from_bytes(length_bytes)
    return tag, *_read_bytes(rest, length)


def _detect_openssh_key(data: memoryview) -> tuple[str, int] | None:
    """Parse an OpenSSH key: cipher, KDF, KDF options, key count, public keys, private section."""
    rest = data[len(OPENSSH_MAGIC) :]
    for _ in range(3):
        _, rest = _read_ssh_string(rest)
    key_count, rest = _read_bytes(rest, 4)
    for _ in range(int.from_bytes(key_count)):
        public_key, rest = _read_ssh_string(rest)
        _read_ssh_string(public_key)
    private_section, rest = _read_ssh_string(rest)
    return ("openssh_key", len(data) - len(rest)) if private_section else None


def _read_ssh_string(data: memoryview) -> tuple[memoryview, memoryview]:
    length, rest = _read_bytes(data, 4)
    return _read_bytes(rest, int.from_bytes(length))


def _detect_pgp_key(data: memoryview) -> tuple[str, int] | None:
    """Detect a version 4 secret key packet, including all subsequent packets such as subkeys."""
    body, rest = _read_pgp_packet(data)
    (version, *_, algorithm, first_byte, second_byte, third_byte), _ = _read_bytes(
        body, 9
    )
    if algorithm in PGP_INTEGER_ALGORITHMS:
        bits = first_byte << 8 | second_byte
        is_valid = (
            512 <= bits < 8 * len(body)
            and third_byte.bit_length() == (bits - 1) % 8 + 1
        )
    else:
        is_valid = (
            algorithm in PGP_CURVE_ALGORITHMS
            and first_byte <= 10
            and second_byte in (0x2A, 0x2B)
        )
    if version != 4 or not is_valid:
        return None
    with suppress(ValueError):
        while rest:
            _, rest = _read_pgp_packet(rest)
    return "pgp_key", len(data) - len(rest)


def _read_pgp_packet(data: memoryview) -> tuple[memoryview, memoryview]:
    (header, first_byte), rest = _read_bytes(data, 2)
    if header < 0x80:
        raise ValueError("no packet starts here")
    if header < 0xC0:
        length_bytes, rest = _read_bytes(data[1:], 1 << (header & 3))
        return _read_bytes(rest, int.from_bytes(length_bytes))
    if first_byte < 192:
        return _read_bytes(rest, first_byte)
    length_bytes, rest = _read_bytes(rest, 4 if first_byte == 255 else 1)
    return _read_bytes(
        rest,
        int.from_bytes(length_bytes)
        + (0 if first_byte == 255 else (first_byte - 192) * 256 + 192),
    )


def _read_bytes(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    if size > len(data):
        raise ValueError("a length reaches past the end of its container")
    return data[:size], data[size:]
