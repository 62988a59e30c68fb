-- Vote values that are not allowed, and text over its column's limit.
WITH texts (table_name, row_id, cell) AS (
    SELECT 'forum_users', id, unnest([
        {name: 'username', text: username, most: 50},
        {name: 'email', text: email, most: 100},
        {name: 'password_hash', text: password_hash, most: 128},
        {name: 'status', text: status, most: 20}
    ]) FROM forum_users
    UNION
    SELECT 'communities', id, unnest([
        {name: 'name', text: name, most: 50},
        {name: 'description', text: description, most: 255}
    ]) FROM communities
    UNION
    SELECT 'flairs', id, unnest([
        {name: 'text', text: text, most: 50},
        {name: 'color', text: color, most: 20}
    ]) FROM flairs
    UNION
    SELECT 'posts', id, unnest([
        {name: 'title', text: title, most: 255},
        {name: 'type', text: type, most: 20}
    ]) FROM posts
    UNION
    SELECT 'bank_cards', card_id, unnest([
        {name: 'card_number', text: card_number, most: 19},
        {name: 'cvv', text: cvv, most: 3}
    ]) FROM bank_cards
    UNION
    SELECT 'bank_accounts', account_id, unnest([
        {name: 'iban', text: iban, most: 34},
        {name: 'bank_code', text: bank_code, most: 11},
        {name: 'national_id', text: national_id, most: 15},
        {name: 'account_type', text: account_type, most: 100},
        {name: 'currency_code', text: currency_code, most: 3},
        {name: 'bank_name', text: bank_name, most: 150},
        {name: 'branch_name', text: branch_name, most: 150},
        {name: 'first_name', text: first_name, most: 150},
        {name: 'last_name', text: last_name, most: 150}
    ]) FROM bank_accounts
    UNION
    SELECT 'bank_transactions', transaction_id, unnest([
        {name: 'receiver_iban', text: receiver_iban, most: 34},
        {name: 'currency_code', text: currency_code, most: 3}
    ]) FROM bank_transactions
)
SELECT table_name, row_id::VARCHAR AS row_key, cell.name AS column_name,
       length(rtrim(cell.text, ' ')) AS found
FROM texts WHERE found > cell.most
UNION
SELECT 'votes', concat_ws(':', user_id, post_id, seq), 'value', value
FROM votes WHERE value NOT IN (-1, 1)
UNION
SELECT 'forum_calls', event_id::VARCHAR, 'value', value FROM forum_calls WHERE value NOT IN (-1, 1)
