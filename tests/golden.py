"""Seven small hand-written traces with hand-checked results."""

GOLDEN = [
    '{"header":{"transactionID":1,"entranceChannelCode":"001","processDate":"20170328","processTime":"093000","processState":3,"processType":0,"screenCode":"SCR"},"services":[{"serviceName":"LOG","order":5,"parent":2,"startTime":60,"endTime":60,"queries":[],"poms":[]},{"serviceName":"PAY","order":2,"parent":1,"startTime":0,"endTime":100,"queries":[{"queryName":"ACC","isExecuted":true,"startTime":0,"endTime":10},{"queryName":"SKIP","isExecuted":false,"startTime":0,"endTime":50}],"poms":[{"pomName":"ACC","isExecuted":true,"startTime":10,"endTime":15}]},{"serviceName":"LOG","order":4,"parent":3,"startTime":25,"endTime":35,"queries":[],"poms":[]},{"serviceName":"AUTH","order":3,"parent":2,"startTime":20,"endTime":50,"queries":[],"poms":[]}]}',
    '{"header":{"transactionID":2,"entranceChannelCode":"001","processDate":"20170328","processTime":"095959","processState":3,"processType":0,"screenCode":"SCR"},"services":[{"serviceName":"PAY","order":2,"parent":1,"startTime":0,"endTime":40,"queries":[],"poms":[]},{"serviceName":"LOG","order":3,"parent":2,"startTime":0,"endTime":4,"queries":[],"poms":[]},{"serviceName":"LOG","order":4,"parent":2,"startTime":4,"endTime":10,"queries":[],"poms":[]}]}',
    '{"header":{"transactionID":3,"entranceChannelCode":"002","processDate":"20170328","processTime":"101000","processState":9,"channelTrxName":"TRX","channelExecTrxName":"EXEC","channelHostProcessCode":"7"},"services":[{"serviceName":"PAY","order":2,"parent":1,"startTime":0,"endTime":9,"queries":[],"poms":[]}]}',
    '{"header":{"transactionID":4,"entranceChannelCode":"002","processDate":"20170402","processTime":"180000","processState":3,"processType":7,"queueName":"QUE","screenCode":"SCR","channelExecTrxName":"EXEC","channelHostProcessCode":"7"},"services":[{"serviceName":"POST","order":2,"parent":0,"startTime":0,"endTime":10,"queries":[],"poms":[]},{"serviceName":"LOG","order":3,"parent":2,"startTime":0,"endTime":25,"queries":[],"poms":[]}]}',
    '{"header":{"transactionID":5,"entranceChannelCode":"003","processDate":"20170402","processTime":"090000","processState":3,"processType":1,"screenCode":"null","batchName":"BAT"},"services":[{"serviceName":"EOD","order":2,"parent":1,"startTime":0,"endTime":7,"queries":[],"poms":[]}]}',
    '{"header":{"transactionID":6,"entranceChannelCode":"003","processDate":"20170403","processTime":"000501","processState":3},"services":[{"serviceName":"EOD","order":2,"parent":1,"startTime":5,"endTime":5,"queries":[],"poms":[]}]}',
    '{"header":{"transactionID":12345678901234567890123456,"entranceChannelCode":"003","processDate":"20170403","processTime":"120000","processState":3},"services":[]}',
]

N = None

CALL_TREES = {
    ("20170328", "001", "SCR", 0, N, N, "AUTH", "AUTH-PAY-SCR"): 1,
    ("20170328", "001", "SCR", 0, N, N, "LOG", "LOG-AUTH-PAY-SCR"): 1,
    ("20170328", "001", "SCR", 0, N, N, "LOG", "LOG-PAY-SCR"): 3,
    ("20170328", "001", "SCR", 0, N, N, "PAY", "PAY-SCR"): 2,
    ("20170328", "002", "TRX", 2, "EXEC", "7", "PAY", "PAY-TRX-EXEC"): 1,
    ("20170402", "002", "QUE", 9, "EXEC", "7", "LOG", "LOG-POST-root-EXEC"): 1,
    ("20170402", "003", "BAT", 1, N, N, "EOD", "EOD-BAT"): 1,
    ("20170403", "003", N, 7, N, N, "EOD", "EOD-null"): 1,
}

DEPENDENCY_TREES = {
    ("20170328", "001", "SCR", 0, N, N, "PAY", "SCR-PAY-AUTH-LOG"): 1,
    ("20170328", "001", "SCR", 0, N, N, "PAY", "SCR-PAY-LOG"): 3,
    ("20170328", "002", "TRX", 2, "EXEC", "7", "PAY", "TRX-PAY"): 1,
    ("20170402", "002", "QUE", 9, "EXEC", "7", "POST", "root-POST-LOG"): 1,
    ("20170402", "003", "BAT", 1, N, N, "EOD", "BAT-EOD"): 1,
    ("20170403", "003", N, 7, N, N, "EOD", "null-EOD"): 1,
}

TRANSACTION_DETAILS = {
    ("20170328", "001", "SCR", 0, N, N, "PAY", "AUTH"): (20, 1),
    ("20170328", "001", "SCR", 0, N, N, "PAY", "LOG"): (20, 4),
    ("20170328", "001", "SCR", 0, N, N, "PAY", "PAY"): (100, 2),
    ("20170402", "002", "QUE", 9, N, N, "POST", "LOG"): (25, 1),
    ("20170402", "002", "QUE", 9, N, N, "POST", "POST"): (-15, 1),
    ("20170402", "003", "BAT", 1, N, N, "EOD", "EOD"): (7, 1),
    ("20170403", "003", N, 7, N, N, "EOD", "EOD"): (0, 1),
}

SERVICE_DETAILS = {
    ("20170328", 90000, "001", "AUTH", "LOG", 3): (10, 1),
    ("20170328", 90000, "001", "AUTH", "code", 6): (20, 1),
    ("20170328", 90000, "001", "LOG", "code", 6): (20, 4),
    ("20170328", 90000, "001", "PAY", "ACC", 4): (10, 1),
    ("20170328", 90000, "001", "PAY", "ACC", 5): (5, 1),
    ("20170328", 90000, "001", "PAY", "AUTH", 3): (30, 1),
    ("20170328", 90000, "001", "PAY", "LOG", 3): (10, 3),
    ("20170328", 90000, "001", "PAY", "code", 6): (85, 2),
    ("20170402", 90000, "003", "EOD", "code", 6): (7, 1),
    ("20170402", 180000, "002", "LOG", "code", 6): (25, 1),
    ("20170402", 180000, "002", "POST", "LOG", 3): (25, 1),
    ("20170402", 180000, "002", "POST", "code", 6): (-15, 1),
    ("20170403", 0, "003", "EOD", "code", 6): (0, 1),
}
