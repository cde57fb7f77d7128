"""Outcome codes and the exact messages of each validation rule, in rule order."""

CREATED = 201
INVALID = 400
CONFLICT = 409

STATUS_CREATED = "created"
STATUS_ERROR = "error"

# Any body that cannot be decoded, for both request kinds.
INVALID_BODY = "invalid request body"

# Session upload rules, checked in this order after normalizing.
ROOM_EMPTY = "room is empty"
SOURCE_EMPTY = "source is empty"
FINISHED_ZERO = "finished_at is zero"
STARTED_ZERO = "started_at is zero"
ENDS_BEFORE_START = "finished_at must be greater than or equal to started_at"
SCANS_EMPTY = "scans is empty"
BAD_SCAN_CARD = "invalid card_uid format"

# Registration rules, checked in this order after normalizing.
BAD_STUDENT_CARD = "invalid uid card"
GROUP_EMPTY = "group name empty"
BAD_COURSE = "invalid course"
NAME_EMPTY = "full name empty"
CARD_TAKEN = "student with this card_uid already exists"
