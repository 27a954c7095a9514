"""DuckDB reference queries for ``chat``."""

from rowloom.plans.shared_sql import json_object, json_string

_RESPONSES = f"""
    SELECT *, {json_string("parsed", "$.choices[0].message.content")} AS content
    FROM (SELECT DISTINCT *, {json_object("response")} AS parsed FROM chat_calls)
"""

ECHOED_CALLS = """
    SELECT call_id, sent_at, engine,
           CASE WHEN coalesce(len(messages), 0) = 0 OR len(messages) > len(list_filter(messages,
                    lambda m: m.content IS NOT NULL AND m.role IN ('system', 'user', 'assistant')))
                THEN 'invalid'
                WHEN messages[-1].role <> 'user' THEN 'failed' ELSE 'ok' END AS status,
           if(status = 'ok', len(messages) || ': ' || messages[-1].content, NULL) AS reply
    FROM (SELECT DISTINCT * FROM chat_calls)
"""

CHAT_BATCH_COMPLETE = f"SELECT call_id, engine, status, reply FROM ({ECHOED_CALLS})"

CHAT_ASSEMBLE = """
    SELECT conv_id,
           if(prompted, given, [{role: 'system', content: 'You are a helpful assistant.'}] || given)
               AS messages,
           len(messages)::INTEGER AS n_messages, given[-1].role = 'user' AS awaits_reply
    FROM (
        SELECT conv_id, list({role: role, content: text} ORDER BY turn, role, text) AS given,
               bool_or(role = 'system') AS prompted
        FROM (SELECT DISTINCT * FROM conversations)
        WHERE turn IS NOT NULL AND text IS NOT NULL AND role IN ('system', 'user', 'assistant')
        GROUP BY conv_id
    )
"""

CHAT_REPLY_EXTRACT = f"""
    SELECT call_id,
           CASE WHEN response IS NULL THEN 'no_response' WHEN parsed IS NULL THEN 'bad_json'
                WHEN json_type(parsed, '$.error') <> 'NULL' THEN 'error'
                WHEN content IS NULL THEN 'no_content' ELSE 'ok' END AS status,
           if(status = 'ok', content, NULL) AS reply,
           {json_string("parsed", "$.choices[0].finish_reason")} AS finish_reason,
           {json_string("parsed", "$.error.code")} AS error_code
    FROM ({_RESPONSES})
"""

CHAT_USAGE_SUMMARY = f"""
    SELECT engine, sent_at::DATE AS sent_on, count(*) AS n_calls, count(content) AS n_replies,
           sum(if(json_type(parsed, '$.usage.prompt_tokens') LIKE '%BIGINT',
                  (parsed ->> '$.usage.prompt_tokens')::BIGINT, 0))::BIGINT AS prompt_tokens,
           sum(if(json_type(parsed, '$.usage.completion_tokens') LIKE '%BIGINT',
                  (parsed ->> '$.usage.completion_tokens')::BIGINT, 0))::BIGINT AS completion_tokens
    FROM ({_RESPONSES}) GROUP BY ALL
"""
