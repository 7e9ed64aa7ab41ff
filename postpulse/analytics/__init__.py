"""Reports implemented as DataFrame transformations.

Input naming conventions:
    listings: one row per post per fetch.
    posts: the latest listing row for each post.
    messages: broker records; `scored` messages are decoded and have a `sentiment` column.
    mentions: the latest decoded message for each keyword and post.
    comments: the latest decoded message for each comment.
"""
