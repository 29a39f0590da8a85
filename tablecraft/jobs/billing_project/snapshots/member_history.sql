SELECT * FROM {{ current_members }}
