SELECT msg_offset, doc ->> '$.symbol' AS symbol, doc ->> '$.error' AS error FROM ({{json_messages: dead_letters}})
