-- Every transaction with its activity bucket.
-- The rules are the default buckets with their LIKE patterns, in the order in which they are tried.
WITH rules (place, bucket, patterns) AS (VALUES
    (1, 'Bridging', [
        '%bridge%', 'depositeth(%', 'withdraweth(%', 'sendmessage(%', 'send(%',
        'transferremote(%', 'depositforburn(%', 'receivemessage(%', 'sendfrom(%', 'sendtoken(%']),
    (2, 'Swapping', [
        'swap%', '%swap(%', 'execute(bytes commands%', 'exactinput%', 'exactoutput%',
        'smartswap%', 'multicall(%', 'snwap%', 'approve(%', 'permit(%']),
    (3, 'NFT', [
        'mint%', 'safemint%', '%erc721%', '%erc1155%', 'mintcube%', 'mintwithvoucher%',
        'mintwithsignature%', 'purchase(%', 'setapproval%']),
    (4, 'DeFi', [
        'supply(%', 'borrow(%', 'repay%', 'addliquidity%', 'removeliquidity%', 'stake(%',
        'unstake%', 'deposit(%', 'withdraw(%', 'harvest%', 'getreward%', 'claimrewards%',
        'redeem%', 'createlock%', 'increaseliquidity%', 'approvedelegation%']),
    (5, 'DAO_and_Campaigns', [
        'checkin%', 'attest%', 'vote(%', 'register%', 'participate%', 'verifyandattest%',
        'setscore%', 'onchaingm%', 'dailygm%']),
    (6, 'Transfers', ['transfer(%']),
    (7, 'Claims', ['claim(%', 'claimall%'])
),
matched AS (
    SELECT function_name, arg_min(bucket, place) AS bucket
    FROM (SELECT DISTINCT function_name FROM wallet_txs)
    JOIN (SELECT place, bucket, unnest(patterns) AS pattern FROM rules)
        ON lower(function_name) LIKE pattern
    GROUP BY function_name
)
SELECT sent.*,
    coalesce(bucket, if(sent.function_name IS NULL, 'Unknown', 'Unclassified')) AS activity_bucket
FROM ${sent_transactions} AS sent
LEFT JOIN matched USING (function_name)
