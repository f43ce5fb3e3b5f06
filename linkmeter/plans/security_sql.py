"""DuckDB SQL equivalent of the account audit. The other security jobs need a packet decoder, which SQL lacks."""

ACCOUNT_VIOLATIONS = """
WITH accounts AS (
    SELECT *, coalesce(auth_proto, '') IN ('MD5', 'SHA') AS signs,
        coalesce(priv_proto, '') IN ('DES', 'AES', 'AES192', 'AES256', 'AES192C', 'AES256C') AS encrypts
    FROM usm_users)
SELECT cred_id, engine_id, user_name, CASE
    WHEN sec_level = 3 AND NOT encrypts THEN 'priv_protocol'
    WHEN sec_level IN (1, 3) AND NOT signs THEN 'auth_protocol'
    WHEN sec_level IN (0, 1, 3) AND coalesce(user_name, '') = '' THEN 'user_name'
    WHEN sec_level IS NULL OR sec_level NOT IN (0, 1, 3) THEN 'level'
    WHEN encrypts AND coalesce(octet_length(priv_key), 0) = 0 AND coalesce(priv_pass, '') = '' THEN 'priv_secret'
    WHEN signs AND coalesce(octet_length(auth_key), 0) = 0 AND coalesce(auth_pass, '') = '' THEN 'auth_secret'
    END AS violation
FROM accounts WHERE violation IS NOT NULL"""
