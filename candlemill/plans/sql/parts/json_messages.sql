SELECT *, {{json_object: message}} AS doc
FROM (SELECT *, try(decode(msg_value)) AS message FROM $1)
