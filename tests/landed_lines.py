"""Landed lines that several tests share."""

TOPIC = "title-events"
# Landed bodies made up for the test, including blank, repeated, invalid and cut-off lines.
DAY1 = ['{"user_name": "ann", "anime_id": 1, "score": 5, "status": 2}',
        '{"user_name": "ann", "anime_id": 1, "score": 7, "status": 2}',
        "",
        '{"user_name": "bob", "anime_id": 2, "score": 4, "status": 2}',
        '{"user_name": "bob", "anime_id": 2, "score": 4, "status": 2}',
        "not json"]
DAY2 = ['{"user_name": "ann", "anime_id": 1, "score": 3, "status": 2}',
        '{"user_name": "cat", "anime_id": 3, "score": 9, "status": 6}',
        '{"user_name": "cat", "anime_id": 3, "sco']
