-- after: feed_quote_decode
