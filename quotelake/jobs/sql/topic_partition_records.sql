SELECT topic, part_no, msg_offset, msg_key, msg_value, timezone('UTC', published_at) AS published_at
FROM feed_messages WHERE part_no = 0
