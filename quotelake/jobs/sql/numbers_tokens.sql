-- after: number_tokens
SELECT line_id, file_name, line_no, pos, token, value FROM tokens
