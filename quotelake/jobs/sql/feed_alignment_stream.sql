-- after: feed_day_alignment
